-- Running buy and sell totals and net position over windows in end order.
WITH w AS ({trade_window_totals}),
r AS (
  SELECT *, sum(Total_Buy) OVER (ORDER BY "end" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS RTotalBuy,
            sum(Total_Sell) OVER (ORDER BY "end" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS RTotalSell
  FROM w
)
SELECT start, "end", Total_Buy, Total_Sell, RTotalBuy, RTotalSell, RTotalBuy - RTotalSell AS NetValue
FROM r
