-- load_arr_ledger: the expected result in plain SQL, a test oracle for the Spark job of the same name.
WITH led AS (
  SELECT activity_id, any_value(subscriber_id) AS subscriber_id, any_value(activity_date) AS activity_date,
    lower(trim(any_value(activity_type))) AS activity_type, any_value(activity_arr_movement) AS activity_arr_movement,
    any_value(recorded_at) AS recorded_at
  FROM arr_ledger GROUP BY activity_id
)
SELECT activity_id, subscriber_id, activity_date, activity_type, activity_arr_movement, recorded_at FROM led
WHERE activity_arr_movement <> 0 AND (
  (activity_type IN ('new', 'expansion', 'reactivation') AND activity_arr_movement > 0)
  OR (activity_type IN ('contraction', 'churn') AND activity_arr_movement < 0))
