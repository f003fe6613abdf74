-- The ten items of each store with the highest sales.
WITH sold AS (
  SELECT StoreID, li.ItemCode AS ItemCode, round(sum(coalesce(li.TotalValue, 0)), 2) AS sales,
         CAST(sum(coalesce(li.ItemQty, 0)) AS BIGINT) AS quantity
  FROM (SELECT StoreID, unnest(InvoiceLineItems) AS li FROM (SELECT DISTINCT * FROM invoices))
  WHERE li.ItemCode IS NOT NULL
  GROUP BY 1, 2
)
SELECT StoreID, CAST(row_number() OVER (PARTITION BY StoreID ORDER BY sales DESC, ItemCode) AS INTEGER) AS rank,
       ItemCode, sales, quantity
FROM sold
QUALIFY rank <= 10
