-- Clicks 0 to 2 days after an impression, from decoded messages, repeats counted once.
WITH i AS (
  SELECT DISTINCT json_extract_string(j, '$.ImpressionId') AS ImpressionId,
         json_extract_string(j, '$.Campaigner') AS Campaigner,
         try_strptime(json_extract_string(j, '$.CreatedTime'), '%Y-%m-%d %H:%M:%S') AS ImpressionTime
  FROM (SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j FROM impression_messages)
),
c AS (
  SELECT DISTINCT json_extract_string(j, '$.ImpressionId') AS ImpressionId,
         try_strptime(json_extract_string(j, '$.CreatedTime'), '%Y-%m-%d %H:%M:%S') AS ClickTime
  FROM (SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j FROM click_messages)
)
SELECT i.ImpressionId, i.Campaigner, i.ImpressionTime, c.ClickTime
FROM i JOIN c ON i.ImpressionId = c.ImpressionId
 AND c.ClickTime >= i.ImpressionTime AND c.ClickTime <= i.ImpressionTime + INTERVAL 2 DAY
