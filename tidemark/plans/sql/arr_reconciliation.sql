-- arr_reconciliation: the expected result in plain SQL, a test oracle for the Spark job of the same name.
WITH ledger AS (
  SELECT subscriber_id, CAST(date_trunc('month', activity_date) AS DATE) AS month, sum(activity_arr_movement) AS amount
  FROM (SELECT DISTINCT * FROM arr_ledger) WHERE lower(trim(activity_type, ' ')) IN ('expansion', 'contraction') GROUP BY ALL
), history AS (
  SELECT subscriber_id, CAST(date_trunc('month', activity_date) AS DATE) AS month,
    sum(coalesce(expansion_arr, 0) + coalesce(contraction_arr, 0)) AS amount
  FROM arr_history GROUP BY ALL
)
SELECT subscriber_id, month, CAST(l.amount AS DECIMAL(28,2)) AS ledger_arr, CAST(h.amount AS DECIMAL(28,2)) AS history_arr,
  CAST(coalesce(l.amount, 0) - coalesce(h.amount, 0) AS DECIMAL(28,2)) AS difference
FROM ledger l FULL JOIN history h USING (subscriber_id, month)
