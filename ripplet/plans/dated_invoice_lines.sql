-- Flat invoice lines with the UTC day of their invoice.
SELECT *, CAST(to_timestamp(CreatedTime / 1000) AT TIME ZONE 'UTC' AS DATE) AS day FROM ({invoice_lines})
