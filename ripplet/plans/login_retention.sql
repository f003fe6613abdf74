-- Users by the day of their first login, and how many logged in on each later day.
WITH l AS (
  SELECT DISTINCT login_id, try_strptime(login_time, '%Y-%m-%d %H:%M:%S')::DATE AS day
  FROM logins WHERE login_id IN (SELECT login_id FROM users) AND try_strptime(login_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
c AS (SELECT login_id, min(day) AS cohort FROM l GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS users FROM c GROUP BY 1),
returns AS (SELECT cohort, day, count(*) AS returned FROM l JOIN c USING (login_id) GROUP BY 1, 2)
SELECT cohort, (d.day - cohort)::INTEGER AS days_after, users, coalesce(returned, 0) AS returned, coalesce(returned, 0) / users AS retention
FROM sizes JOIN (SELECT DISTINCT day FROM l) d ON d.day >= cohort LEFT JOIN returns r USING (cohort, day)
