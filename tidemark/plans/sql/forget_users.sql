-- forget_users: the expected result in plain SQL, a test oracle for the Spark job of the same name.
WITH personal AS (
  SELECT event_id FROM app_events WHERE user_id IN (SELECT user_id FROM app_users WHERE country = 'SE')
), kept AS (
  SELECT * FROM app_events
  WHERE event_date = CAST(event_time AS DATE)
    AND event_time >= TIMESTAMP '2022-01-01 00:00:00' AND event_time < TIMESTAMP '2025-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, user_id NULLS FIRST) = 1
)
SELECT event_id, CASE WHEN event_id NOT IN (SELECT event_id FROM personal) THEN user_id END AS user_id,
  event_time, event_date, event_name, platform, app_version,
  CASE WHEN event_id NOT IN (SELECT event_id FROM personal) THEN properties END AS properties, received_at
FROM kept
