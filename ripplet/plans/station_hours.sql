-- Hourly means per station, hours without events on the line between their neighbours.
WITH h AS (
  SELECT stationId, date_trunc('hour', "timestamp"::TIMESTAMP) AS hour, count(*) AS events, avg(pressure) AS pressure, avg(temp) AS temp
  FROM (SELECT DISTINCT * FROM weather_events) GROUP BY 1, 2
),
n AS (
  SELECT *, lead(hour) OVER w AS next_hour, lead(pressure) OVER w AS next_pressure, lead(temp) OVER w AS next_temp
  FROM h WINDOW w AS (PARTITION BY stationId ORDER BY hour)
),
f AS (
  SELECT *, unnest(generate_series(hour, coalesce(next_hour - INTERVAL 1 HOUR, hour), INTERVAL 1 HOUR)) AS filled FROM n
)
SELECT stationId, filled AS hour, CASE WHEN filled = hour THEN events ELSE 0 END AS events,
       CASE WHEN filled = hour THEN pressure ELSE pressure + (next_pressure - pressure) * (epoch(filled) - epoch(hour)) / (epoch(next_hour) - epoch(hour)) END AS pressure,
       CASE WHEN filled = hour THEN temp ELSE temp + (next_temp - temp) * (epoch(filled) - epoch(hour)) / (epoch(next_hour) - epoch(hour)) END AS temp
FROM f
