-- retention_survival: the expected result in plain SQL, a test oracle for the Spark job of the same name.
WITH members AS (
  SELECT user_id, created_date, coalesce((SELECT max(event_date) FROM app_events e WHERE e.user_id = u.user_id
    AND event_date BETWEEN created_date AND DATE '2024-12-31' AND event_name IN ('page_view','click','purchase')), created_date) AS last
  FROM app_users u WHERE created_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
), lives AS (
  SELECT CAST(date_diff('day', date_trunc('week', created_date), date_trunc('week', last)) / 7 AS BIGINT) AS lifetime,
    last < DATE '2024-12-02' AS is_lost
  FROM members
), weeks AS (
  SELECT unnest(range(0, (SELECT max(lifetime) + 1 FROM lives))) AS week
), risks AS (
  SELECT week, (SELECT count(*) FROM lives WHERE lifetime >= week) AS at_risk,
    (SELECT count(*) FROM lives WHERE lifetime = week AND is_lost) AS lost
  FROM weeks
)
SELECT week AS weeks_since_created, at_risk, lost,
  product(1 - lost / at_risk) OVER (ORDER BY week ROWS UNBOUNDED PRECEDING) AS survival
FROM risks
