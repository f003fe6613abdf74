-- Greatest reading per sensor per 15-minute window sliding every 5 minutes.
WITH r AS ({sensor_readings}),
w AS (
  SELECT SensorID, time_bucket(INTERVAL 5 MINUTE, CreatedTime) - k.range * INTERVAL 5 MINUTE AS start,
         Reading
  FROM r CROSS JOIN range(3) AS k
  WHERE CreatedTime IS NOT NULL
)
SELECT SensorID, start, start + INTERVAL 15 MINUTE AS "end", max(Reading) AS Max_Temp
FROM w GROUP BY SensorID, start
