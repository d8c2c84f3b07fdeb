-- load_users: the expected result in plain SQL, a test oracle for the Spark job of the same name.
SELECT user_id, arg_max(created_date, updated_at) AS created_date, arg_max(signup_channel, updated_at) AS signup_channel,
  arg_max(country, updated_at) AS country, arg_max(plan, updated_at) AS plan, max(updated_at) AS updated_at
FROM app_users WHERE user_id IS NOT NULL GROUP BY user_id
