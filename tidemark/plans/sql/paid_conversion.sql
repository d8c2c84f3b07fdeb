-- paid_conversion: the expected result in plain SQL, a test oracle for the Spark job of the same name.
WITH members AS (
  SELECT user_id, CAST(date_trunc('month', created_date) AS DATE) AS cohort_month FROM app_users
  WHERE created_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
), grid AS (
  SELECT cohort_month, unnest(range(0, date_diff('month', cohort_month, DATE '2024-12-01') + 1)) AS months
  FROM (SELECT DISTINCT cohort_month FROM members)
), paid AS (
  SELECT subscriber_id AS user_id, date_trunc('month', min(activity_date)) AS paid_month
  FROM arr_ledger WHERE activity_arr_movement > 0 GROUP BY 1
)
SELECT g.cohort_month, months AS months_since_created, count(*) AS cohort_size,
  count(*) FILTER (WHERE paid_month <= g.cohort_month + to_months(CAST(months AS INTEGER))) AS paying_users,
  100.0 * count(*) FILTER (WHERE paid_month <= g.cohort_month + to_months(CAST(months AS INTEGER))) / count(*) AS conversion
FROM grid g JOIN members m ON m.cohort_month = g.cohort_month LEFT JOIN paid USING (user_id)
GROUP BY 1, 2
