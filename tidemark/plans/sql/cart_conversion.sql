-- cart_conversion: the expected result in plain SQL, a test oracle for the Spark job of the same name.
WITH ev AS (
  SELECT * FROM app_events
  WHERE event_date = CAST(event_time AS DATE)
    AND event_time >= TIMESTAMP '2022-01-01 00:00:00' AND event_time < TIMESTAMP '2025-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT c.event_id, any_value(c.user_id) AS user_id, any_value(c.platform) AS platform,
  any_value(c.event_time) AS carted_at, min(p.event_time) AS purchased_at
FROM ev c LEFT JOIN ev p ON p.user_id = c.user_id AND p.event_name = 'purchase'
  AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 60 MINUTE
WHERE c.event_name = 'add_to_cart'
GROUP BY c.event_id
