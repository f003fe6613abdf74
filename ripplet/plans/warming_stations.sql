-- Stations with fewer than 3 events, shown with epoch times and zero means.
SELECT stationId, TIMESTAMP '1970-01-01 00:00:00' AS startTime,
       TIMESTAMP '1970-01-01 00:00:00' AS endTime, 0.0 AS pressureAvg, 0.0 AS tempAvg
FROM weather_events GROUP BY stationId HAVING count(*) < 3
