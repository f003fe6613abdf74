-- Interval pairs plus unclicked impressions whose range the watermark passed.
WITH p AS ({impression_click_interval_pairs}),
i AS (
  SELECT ImpressionId, Campaigner, try_strptime(CreatedTime, '%Y-%m-%d %H:%M:%S') AS ImpressionTime
  FROM impressions
),
c AS (
  SELECT ImpressionId, try_strptime(CreatedTime, '%Y-%m-%d %H:%M:%S') AS ClickTime FROM ad_clicks
),
wm AS (
  SELECT least((SELECT max(ImpressionTime) FROM i), (SELECT max(ClickTime) FROM c))
         - INTERVAL 30 MINUTE AS w
)
SELECT * FROM p
UNION ALL
SELECT i.ImpressionId, i.Campaigner, i.ImpressionTime, CAST(NULL AS TIMESTAMP) AS ClickTime
FROM i
WHERE i.ImpressionTime IS NOT NULL
  AND i.ImpressionTime + INTERVAL 15 MINUTE < (SELECT w FROM wm)
  AND NOT EXISTS (
    SELECT 1 FROM c
    WHERE c.ImpressionId = i.ImpressionId
      AND c.ClickTime >= i.ImpressionTime AND c.ClickTime <= i.ImpressionTime + INTERVAL 15 MINUTE
  )
