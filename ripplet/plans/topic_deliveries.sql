-- Messages of each topic and partition that are missing, unreadable, repeated or late.
WITH m AS (
  SELECT *, true AS in_millis FROM invoice_messages
  UNION ALL SELECT *, false FROM trade_messages
  UNION ALL SELECT *, false FROM impression_messages
  UNION ALL SELECT *, false FROM click_messages
),
r AS (
  SELECT topic, "partition", "offset", "timestamp"::TIMESTAMP AS arrived, value, in_millis,
         CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j FROM m
),
t AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS readable,
         CASE WHEN NOT in_millis THEN try_strptime(json_extract_string(j, '$.CreatedTime'), '%Y-%m-%d %H:%M:%S')
              WHEN json_type(j, '$.CreatedTime') IN ('UBIGINT', 'BIGINT') THEN make_timestamp(json_extract(j, '$.CreatedTime')::BIGINT * 1000)
         END AS event_time,
         row_number() OVER (PARTITION BY topic, value ORDER BY arrived, "partition", "offset") AS delivery
  FROM r
)
SELECT topic, "partition", count(*) AS messages, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) FILTER (NOT readable) AS unreadable, count(*) FILTER (readable AND delivery > 1) AS repeated,
       count(*) FILTER (event_time < arrived - INTERVAL 30 MINUTE) AS late
FROM t GROUP BY 1, 2
