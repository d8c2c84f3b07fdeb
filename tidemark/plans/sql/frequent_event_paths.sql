-- frequent_event_paths: the expected result in plain SQL, a test oracle for the Spark job of the same name.
WITH ev AS (
  SELECT DISTINCT user_id, event_time, lower(trim(event_name, ' ')) AS name,
    CAST(epoch(date_trunc('second', event_time)) AS BIGINT) AS sec
  FROM app_events WHERE event_time >= TIMESTAMP '2022-01-01 00:00:00' AND user_id IS NOT NULL
), gaps AS (
  SELECT *, CASE WHEN sec - lag(sec) OVER w < 1800 THEN 0 ELSE 1 END AS opens FROM ev
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, name)
), sessions AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_time, name ROWS UNBOUNDED PRECEDING) AS session FROM gaps
), steps AS (
  SELECT user_id, name AS first_event, lead(name, 1) OVER w AS second_event, lead(name, 2) OVER w AS third_event
  FROM sessions WINDOW w AS (PARTITION BY user_id, session ORDER BY event_time, name)
), counted AS (
  SELECT first_event, second_event, third_event, count(*) AS paths, count(DISTINCT user_id) AS users
  FROM steps WHERE third_event IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY paths DESC) AS rank FROM counted
