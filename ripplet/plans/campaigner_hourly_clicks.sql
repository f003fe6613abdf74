-- Matched clicks per campaigner per one-hour window of click time.
WITH p AS ({impression_click_interval_pairs})
SELECT Campaigner, time_bucket(INTERVAL 1 HOUR, ClickTime) AS start,
       time_bucket(INTERVAL 1 HOUR, ClickTime) + INTERVAL 1 HOUR AS "end", count(*) AS clicks
FROM p GROUP BY 1, 2
