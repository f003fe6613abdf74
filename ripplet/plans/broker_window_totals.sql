-- Buy and sell totals per broker per 15-minute window.
WITH t AS ({decoded_trades}),
s AS (
  SELECT BrokerCode, time_bucket(INTERVAL 15 MINUTE, CreatedTime) AS start,
         CASE WHEN lower(Type) = 'buy' THEN CAST(Amount AS DOUBLE) ELSE 0.0 END AS Buy,
         CASE WHEN lower(Type) = 'sell' THEN CAST(Amount AS DOUBLE) ELSE 0.0 END AS Sell
  FROM t WHERE CreatedTime IS NOT NULL
)
SELECT BrokerCode, start, start + INTERVAL 15 MINUTE AS "end",
       sum(Buy) AS Total_Buy, sum(Sell) AS Total_Sell
FROM s GROUP BY BrokerCode, start
