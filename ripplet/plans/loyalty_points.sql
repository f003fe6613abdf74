-- Loyalty points (20% of the invoice total) for every invoice.
SELECT InvoiceNumber, CustomerCardNo, TotalAmount, TotalAmount * 0.2 AS EarnedLoyaltyPoints
FROM invoices
