-- Readings more than three standard deviations from the sensor's readings of the 24 hours before.
WITH r AS (SELECT DISTINCT * FROM ({sensor_readings}) WHERE SensorID IS NOT NULL AND CreatedTime IS NOT NULL AND Reading IS NOT NULL),
b AS (
  SELECT SensorID, CreatedTime, Reading, count(*) OVER w AS n, avg(Reading) OVER w AS usual, stddev_pop(Reading) OVER w AS spread
  FROM r WINDOW w AS (PARTITION BY SensorID ORDER BY CreatedTime RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING)
)
SELECT SensorID, CreatedTime, Reading, usual FROM b WHERE n >= 20 AND abs(Reading - usual) > greatest(3 * spread, 1e-9)
