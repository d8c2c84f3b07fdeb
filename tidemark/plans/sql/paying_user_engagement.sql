-- paying_user_engagement: the expected result in plain SQL, a test oracle for the Spark job of the same name.
WITH moves AS (
  SELECT DISTINCT activity_id, subscriber_id, activity_date, activity_arr_movement FROM arr_ledger
), days AS (
  SELECT s.subscriber_id, d.day FROM (SELECT DISTINCT subscriber_id FROM moves) s,
    (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day) d
), paid AS (
  SELECT subscriber_id, day FROM (
    SELECT d.subscriber_id, d.day, sum(coalesce(m.moved, 0)) OVER (PARTITION BY d.subscriber_id ORDER BY d.day) AS arr
    FROM days d LEFT JOIN (SELECT subscriber_id, activity_date, sum(activity_arr_movement) AS moved FROM moves GROUP BY ALL) m
      ON m.subscriber_id = d.subscriber_id AND m.activity_date = d.day
  ) WHERE arr > 0
), islands AS (
  SELECT subscriber_id, day, day - CAST(row_number() OVER (PARTITION BY subscriber_id ORDER BY day) AS INTEGER) AS island FROM paid
), ev AS (
  SELECT user_id, event_time, event_date, event_name, CAST(epoch(date_trunc('second', event_time)) AS BIGINT) AS sec
  FROM app_events WHERE event_time >= TIMESTAMP '2022-01-01 00:00:00' AND user_id IS NOT NULL
), opens AS (
  SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY user_id ORDER BY event_time, event_name) < 1800 THEN 0 ELSE 1 END AS new FROM ev
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS session FROM opens
), used AS (
  SELECT user_id, event_date AS day, sum(minutes) AS minutes FROM (
    SELECT user_id, event_date, session, CAST(round((max(sec) - min(sec)) / 60.0, 2) AS DECIMAL(18,2)) AS minutes FROM numbered GROUP BY ALL
  ) GROUP BY ALL
)
SELECT subscriber_id, min(i.day) AS paid_from, max(i.day) AS paid_until, count(u.day) AS active_days,
  CAST(coalesce(sum(minutes), 0) AS DECIMAL(28,2)) AS minutes
FROM islands i LEFT JOIN used u ON u.user_id = i.subscriber_id AND u.day = i.day
GROUP BY subscriber_id, island
