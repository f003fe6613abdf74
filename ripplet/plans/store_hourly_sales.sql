-- Invoices and sales per store per one-hour window of creation time, copies once.
WITH u AS ({unique_invoices})
SELECT StoreID, time_bucket(INTERVAL 1 HOUR, CAST(to_timestamp(CreatedTime / 1000) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS start,
       time_bucket(INTERVAL 1 HOUR, CAST(to_timestamp(CreatedTime / 1000) AT TIME ZONE 'UTC' AS TIMESTAMP)) + INTERVAL 1 HOUR AS "end",
       count(*) AS invoices, sum(TotalAmount) AS sales
FROM u WHERE CreatedTime IS NOT NULL
GROUP BY 1, 2
