-- Sensor id, parsed event time and reading of every producer line.
WITH m AS ({sensor_messages}),
j AS (SELECT key, CASE WHEN json_valid(value) THEN value END AS j FROM m)
SELECT key AS SensorID,
       try_strptime(json_extract_string(j, '$.CreatedTime'), '%Y-%m-%d %H:%M:%S') AS CreatedTime,
       CASE WHEN json_type(j, '$.Reading') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(j, '$.Reading') AS DOUBLE) END AS Reading
FROM j
