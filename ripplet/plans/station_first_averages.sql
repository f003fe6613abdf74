-- Per station, span and means of its first 10 events (epoch and zeros when
-- it has fewer than 3).
WITH e AS (
  SELECT stationId, CAST("timestamp" AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts, pressure, temp,
         row_number() OVER (PARTITION BY stationId ORDER BY "timestamp", pressure, temp) AS rn
  FROM weather_events
),
k AS (
  SELECT stationId, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
         avg(pressure) AS p, avg(temp) AS t
  FROM e WHERE rn <= 10 GROUP BY stationId
)
SELECT stationId,
       CASE WHEN n < 3 THEN TIMESTAMP '1970-01-01 00:00:00' ELSE first_ts END AS startTime,
       CASE WHEN n < 3 THEN TIMESTAMP '1970-01-01 00:00:00' ELSE last_ts END AS endTime,
       CASE WHEN n < 3 THEN 0.0 ELSE p END AS pressureAvg,
       CASE WHEN n < 3 THEN 0.0 ELSE t END AS tempAvg
FROM k
