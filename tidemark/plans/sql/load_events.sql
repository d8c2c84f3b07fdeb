-- load_events: the expected result in plain SQL, a test oracle for the Spark job of the same name.
WITH valid AS (
  SELECT * FROM app_events
  WHERE event_date = CAST(event_time AS DATE)
    AND event_time >= TIMESTAMP '2022-01-01 00:00:00' AND event_time < TIMESTAMP '2025-01-01 00:00:00'
)
SELECT event_id, arg_min(user_id, received_at) AS user_id, arg_min(event_time, received_at) AS event_time,
  arg_min(event_date, received_at) AS event_date, arg_min(event_name, received_at) AS event_name,
  arg_min(platform, received_at) AS platform, arg_min(app_version, received_at) AS app_version,
  arg_min(properties, received_at) AS properties, min(received_at) AS received_at
FROM valid GROUP BY event_id
