-- Every impression row paired with every click row of the same id.
SELECT i.ImpressionId, i.Campaigner,
       try_strptime(i.CreatedTime, '%Y-%m-%d %H:%M:%S') AS ImpressionTime,
       try_strptime(c.CreatedTime, '%Y-%m-%d %H:%M:%S') AS ClickTime
FROM impressions AS i JOIN ad_clicks AS c ON i.ImpressionId = c.ImpressionId
