-- PRIME purchases and per-line truncated rewards per loyalty card.
SELECT CustomerCardNo, sum(li.TotalValue) AS TotalPurchase,
       sum(CAST(trunc(li.TotalValue * 0.2) AS BIGINT)) AS AggregatedRewards
FROM (SELECT CustomerCardNo, CustomerType, unnest(InvoiceLineItems) AS li FROM invoices)
WHERE CustomerType = 'PRIME'
GROUP BY CustomerCardNo
