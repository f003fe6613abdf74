-- Pairs of items that share a basket, with support, confidence and lift.
WITH lines AS (
  SELECT DISTINCT id, li.ItemCode AS item
  FROM (SELECT id, unnest(InvoiceLineItems) AS li
        FROM (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM invoices)))
  WHERE li.ItemCode IS NOT NULL
), held AS (
  SELECT item, count(*) AS n FROM lines GROUP BY 1
), total AS (
  SELECT count(DISTINCT id) AS n FROM lines
), pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS baskets
  FROM lines a JOIN lines b ON a.id = b.id AND a.item < b.item
  GROUP BY 1, 2
)
SELECT item_a, item_b, baskets, baskets / total.n AS support, baskets / a.n AS confidence_ab,
       baskets / b.n AS confidence_ba, baskets / a.n / (b.n / total.n) AS lift
FROM pairs JOIN held a ON a.item = item_a JOIN held b ON b.item = item_b, total
