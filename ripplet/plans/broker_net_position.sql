-- Per broker, running buy and sell totals and net position over its windows.
WITH w AS ({broker_window_totals}),
r AS (
  SELECT *, sum(Total_Buy) OVER (PARTITION BY BrokerCode ORDER BY "end" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS RTotalBuy,
            sum(Total_Sell) OVER (PARTITION BY BrokerCode ORDER BY "end" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS RTotalSell
  FROM w
)
SELECT BrokerCode, start, "end", Total_Buy, Total_Sell, RTotalBuy, RTotalSell, RTotalBuy - RTotalSell AS NetValue
FROM r
