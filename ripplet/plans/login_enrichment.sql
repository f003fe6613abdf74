-- Logins of known users with the user's name and the parsed login time.
SELECT u.login_id, u.user_name,
       try_strptime(l.login_time, '%Y-%m-%d %H:%M:%S') AS last_login
FROM logins AS l JOIN users AS u ON l.login_id = u.login_id
