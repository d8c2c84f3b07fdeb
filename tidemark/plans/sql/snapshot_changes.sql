-- snapshot_changes: the expected result in plain SQL, a test oracle for the Spark job of the same name.
WITH ev AS (
  SELECT *, CAST(epoch(date_trunc('second', event_time)) AS BIGINT) AS sec FROM app_events WHERE event_time >= TIMESTAMP '2022-01-01 00:00:00'
), a AS (
  SELECT event_date AS date, user_id, session AS user_session_number, min(event_time) AS starts, max(event_time) AS ends,
    CAST(round((max(sec) - min(sec)) / 60.0, 2) AS DECIMAL(18,2)) AS length
  FROM (
    SELECT *, CAST(sum(new) OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS BIGINT) AS session
    FROM (
      SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY user_id ORDER BY event_time, event_name) < 1800 THEN 0 ELSE 1 END AS new
      FROM ev WHERE received_at < TIMESTAMP '2024-12-01 00:00:00'
    )
  ) GROUP BY event_date, user_id, session
), b AS (
  SELECT event_date AS date, user_id, session AS user_session_number, min(event_time) AS starts, max(event_time) AS ends,
    CAST(round((max(sec) - min(sec)) / 60.0, 2) AS DECIMAL(18,2)) AS length
  FROM (
    SELECT *, CAST(sum(new) OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS BIGINT) AS session
    FROM (
      SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY user_id ORDER BY event_time, event_name) < 1800 THEN 0 ELSE 1 END AS new
      FROM ev WHERE received_at < TIMESTAMP '2025-01-01 00:00:00'
    )
  ) GROUP BY event_date, user_id, session
)
SELECT coalesce(a.date, b.date) AS date, coalesce(a.user_id, b.user_id) AS user_id,
  coalesce(a.user_session_number, b.user_session_number) AS user_session_number,
  CASE WHEN a.date IS NULL THEN 'added' WHEN b.date IS NULL THEN 'removed' ELSE 'changed' END AS change,
  a.starts AS old_session_start_at, b.starts AS new_session_start_at, a.ends AS old_session_end_at, b.ends AS new_session_end_at,
  a.length AS old_session_length, b.length AS new_session_length
FROM a FULL JOIN b ON a.date = b.date AND a.user_id IS NOT DISTINCT FROM b.user_id AND a.user_session_number = b.user_session_number
WHERE (a.starts, a.ends, a.length) IS DISTINCT FROM (b.starts, b.ends, b.length)
