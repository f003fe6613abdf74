-- Decoded invoices with re-delivered copies removed, one row per invoice number.
WITH d AS ({decoded_invoice_messages})
SELECT DISTINCT InvoiceNumber, CreatedTime, StoreID, PosID, CashierID, CustomerType, CustomerCardNo,
       TotalAmount, NumberOfItems, PaymentMethod, CGST, SGST, CESS, DeliveryType, DeliveryAddress,
       InvoiceLineItems
FROM d WHERE InvoiceNumber IS NOT NULL
