WITH profiles AS (
  SELECT uid, arg_max_null(signup_at, updated_at) AS signup_at, arg_max_null(plan, updated_at) AS plan,
         arg_max_null(country, updated_at) AS country, arg_max_null(locale, updated_at) AS locale,
         max(updated_at) AS updated_at
  FROM site_users GROUP BY uid
)
SELECT uid, signup_at, plan, country, locale, updated_at FROM profiles
