-- Successive readings of a sensor that are more than 30 minutes apart.
WITH times AS (SELECT DISTINCT SensorID, CreatedTime FROM ({sensor_readings}) WHERE SensorID IS NOT NULL AND CreatedTime IS NOT NULL)
SELECT SensorID, last_seen, next_seen, epoch(next_seen)::BIGINT - epoch(last_seen)::BIGINT AS silent_seconds
FROM (SELECT SensorID, lag(CreatedTime) OVER (PARTITION BY SensorID ORDER BY CreatedTime) AS last_seen, CreatedTime AS next_seen FROM times)
WHERE silent_seconds > 1800
