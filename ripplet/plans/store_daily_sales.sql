-- Distinct invoices, sales and items per store and UTC day.
SELECT StoreID,
       CAST(to_timestamp(CreatedTime / 1000) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS invoices, sum(TotalAmount) AS sales,
       sum(CAST(NumberOfItems AS BIGINT)) AS items
FROM (SELECT DISTINCT * FROM invoices)
GROUP BY 1, 2
