-- sessionize_events: the expected result in plain SQL, a test oracle for the Spark job of the same name.
WITH ev AS (
  SELECT user_id, event_time, event_date, event_name,
    CAST(epoch(date_trunc('second', event_time)) AS BIGINT) AS sec
  FROM app_events WHERE event_time >= TIMESTAMP '2022-01-01 00:00:00'
), g AS (
  SELECT *, sec - lag(sec) OVER w AS s, lag(event_date) OVER w AS prev_date
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_name)
), f AS (
  SELECT *, CASE WHEN s IS NULL OR s >= 1800 THEN 1 ELSE 0 END AS new_session,
    CASE WHEN s IS NULL OR event_date <> prev_date THEN 1 ELSE 0 END AS new_day
  FROM g
), n AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_time
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS user_session_number
  FROM f
), sessions AS (
  SELECT event_date AS date, user_id, CAST(user_session_number AS BIGINT) AS user_session_number,
    min(event_time) AS session_start_at, max(event_time) AS session_end_at,
    CAST(round((CAST(epoch(date_trunc('second', max(event_time))) AS BIGINT)
              - CAST(epoch(date_trunc('second', min(event_time))) AS BIGINT)) / 60.0, 2) AS DECIMAL(18,2)) AS session_length
  FROM n GROUP BY event_date, user_id, user_session_number
), per_user AS (
  SELECT date, user_id, sum(session_length) AS total_time_spent, count(DISTINCT user_session_number) AS number_of_daily_sessions
  FROM sessions GROUP BY date, user_id
)
SELECT * FROM sessions
