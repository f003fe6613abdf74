-- The users table with each user's latest login time applied.
WITH latest AS (
  SELECT l.login_id, max(try_strptime(l.login_time, '%Y-%m-%d %H:%M:%S')) AS t
  FROM logins AS l JOIN users AS u ON l.login_id = u.login_id
  GROUP BY l.login_id
)
SELECT u.login_id, u.user_name,
       CASE WHEN latest.t IS NULL THEN CAST(u.last_login AT TIME ZONE 'UTC' AS TIMESTAMP)
            WHEN u.last_login IS NULL THEN latest.t
            ELSE greatest(CAST(u.last_login AT TIME ZONE 'UTC' AS TIMESTAMP), latest.t) END AS last_login
FROM users AS u LEFT JOIN latest ON u.login_id = latest.login_id
