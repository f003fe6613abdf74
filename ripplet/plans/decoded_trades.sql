-- Every trade message decoded; event time parsed as whole-second UTC text.
WITH m AS (
  SELECT "partition", "offset",
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS j
  FROM trade_messages
)
SELECT "partition", "offset",
       try_strptime(json_extract_string(j, '$.CreatedTime'), '%Y-%m-%d %H:%M:%S') AS CreatedTime,
       json_extract_string(j, '$.Type') AS Type,
       CASE WHEN json_type(j, '$.Amount') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract(j, '$.Amount') AS INTEGER) END AS Amount,
       json_extract_string(j, '$.BrokerCode') AS BrokerCode
FROM m
