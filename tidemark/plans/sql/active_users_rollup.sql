-- active_users_rollup: the expected result in plain SQL, a test oracle for the Spark job of the same name.
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, platform, country, plan,
  grouping(platform) = 1 AS all_platforms, grouping(country) = 1 AS all_countries, grouping(plan) = 1 AS all_plans,
  count(DISTINCT user_id) AS users
FROM app_events LEFT JOIN app_users USING (user_id)
WHERE event_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
  AND event_name IN ('page_view','click','purchase') AND user_id IS NOT NULL
GROUP BY month, CUBE (platform, country, plan)
