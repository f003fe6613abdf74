-- Producer lines split at the first colon into key and value.
SELECT CASE WHEN strpos(value, ':') > 0 THEN substr(value, 1, strpos(value, ':') - 1) END AS key,
       CASE WHEN strpos(value, ':') > 0 THEN substr(value, strpos(value, ':') + 1) ELSE value END AS value
FROM sensor_lines
