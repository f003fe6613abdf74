-- Recency, frequency and spend of every loyalty card, each scored from 1 to 5.
WITH cards AS (
  SELECT CustomerCardNo, to_timestamp(max(CreatedTime) / 1000) AS last_purchase,
         count(*) AS invoices, round(sum(coalesce(TotalAmount, 0)), 2) AS spend
  FROM (SELECT DISTINCT * FROM invoices)
  WHERE CustomerCardNo IS NOT NULL AND CreatedTime IS NOT NULL
  GROUP BY 1
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM cards
