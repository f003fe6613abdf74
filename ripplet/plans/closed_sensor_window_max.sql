-- Sliding sensor maxima for windows the 30-minute watermark has closed.
WITH w AS ({sensor_window_max}),
r AS ({sensor_readings})
SELECT w.* FROM w
WHERE w."end" <= (SELECT max(CreatedTime) FROM r) - INTERVAL 30 MINUTE
