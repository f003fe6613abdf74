-- Loyalty notifications published per invoice message: key, JSON value of
-- number, card, total and points (null fields left out), and those fields.
WITH invoices AS ({decoded_invoice_messages})
SELECT InvoiceNumber AS key,
       '{' || concat_ws(',',
         CASE WHEN InvoiceNumber IS NOT NULL THEN '"InvoiceNumber":' || to_json(InvoiceNumber) END,
         CASE WHEN CustomerCardNo IS NOT NULL THEN '"CustomerCardNo":' || to_json(CustomerCardNo) END,
         CASE WHEN TotalAmount IS NOT NULL THEN '"TotalAmount":' || to_json(TotalAmount) END,
         CASE WHEN TotalAmount IS NOT NULL THEN '"EarnedLoyaltyPoints":' || to_json(TotalAmount * 0.2) END
       ) || '}' AS value,
       InvoiceNumber, CustomerCardNo, TotalAmount, TotalAmount * 0.2 AS EarnedLoyaltyPoints
FROM invoices
