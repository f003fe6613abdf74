-- Loyalty messages keyed by invoice number whose JSON value holds card,
-- total and points (null fields left out), with the value's fields.
SELECT InvoiceNumber AS key,
       '{' || concat_ws(',',
         CASE WHEN CustomerCardNo IS NOT NULL THEN '"CustomerCardNo":' || to_json(CustomerCardNo) END,
         CASE WHEN TotalAmount IS NOT NULL THEN '"TotalAmount":' || to_json(TotalAmount) END,
         CASE WHEN TotalAmount IS NOT NULL THEN '"EarnedLoyaltyPoints":' || to_json(TotalAmount * 0.2) END
       ) || '}' AS value,
       CustomerCardNo, TotalAmount, TotalAmount * 0.2 AS EarnedLoyaltyPoints
FROM invoices
