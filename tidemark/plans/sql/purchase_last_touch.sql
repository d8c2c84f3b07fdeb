-- purchase_last_touch: the expected result in plain SQL, a test oracle for the Spark job of the same name.
WITH ev AS (
  SELECT * FROM app_events
  WHERE event_date = CAST(event_time AS DATE)
    AND event_time >= TIMESTAMP '2022-01-01 00:00:00' AND event_time < TIMESTAMP '2025-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT p.event_id, any_value(p.user_id) AS user_id, any_value(p.event_time) AS purchased_at,
  any_value(p.platform) AS purchase_platform, max(v.event_time) AS viewed_at,
  list(v.platform ORDER BY v.event_time DESC, v.event_id DESC)[1] AS touch_platform
FROM ev p LEFT JOIN ev v ON v.user_id = p.user_id AND v.event_name = 'page_view'
  AND v.event_time BETWEEN p.event_time - INTERVAL 168 HOUR AND p.event_time
WHERE p.event_name = 'purchase'
GROUP BY p.event_id
