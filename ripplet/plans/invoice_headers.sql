-- Invoice number, card and delivery city and state of every invoice.
SELECT InvoiceNumber, CustomerCardNo,
       DeliveryAddress.City AS City, DeliveryAddress.State AS State
FROM invoices
