-- Distinct impressions and impressions clicked within 15 minutes per campaigner.
WITH i AS (
  SELECT DISTINCT ImpressionId, Campaigner, try_strptime(CreatedTime, '%Y-%m-%d %H:%M:%S') AS t
  FROM impressions WHERE ImpressionId IS NOT NULL
),
c AS (SELECT ImpressionId, try_strptime(CreatedTime, '%Y-%m-%d %H:%M:%S') AS t FROM ad_clicks),
hit AS (
  SELECT DISTINCT i.Campaigner, i.ImpressionId
  FROM i JOIN c ON i.ImpressionId = c.ImpressionId
  WHERE c.t >= i.t AND c.t <= i.t + INTERVAL 15 MINUTE
)
SELECT a.Campaigner, a.impressions, coalesce(h.clicked, 0) AS clicked
FROM (SELECT Campaigner, count(DISTINCT ImpressionId) AS impressions FROM i GROUP BY Campaigner) AS a
LEFT JOIN (SELECT Campaigner, count(*) AS clicked FROM hit GROUP BY Campaigner) AS h
  ON a.Campaigner IS NOT DISTINCT FROM h.Campaigner
