-- Weather rows as typed records with a nested (lon, lat) location.
SELECT stationId, CAST("timestamp" AT TIME ZONE 'UTC' AS TIMESTAMP) AS "timestamp",
       CASE WHEN location IS NOT NULL THEN {'lon': location.lon, 'lat': location.lat} END AS location,
       pressure, temp
FROM weather_events
