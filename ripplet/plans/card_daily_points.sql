-- Invoice rows and loyalty points per card and UTC day.
SELECT CustomerCardNo,
       CAST(to_timestamp(CreatedTime / 1000) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS invoices, sum(TotalAmount * 0.2) AS points
FROM invoices
GROUP BY 1, 2
