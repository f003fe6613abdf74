-- One row per invoice line with header, address and item fields.
SELECT i.InvoiceNumber, i.CreatedTime, i.StoreID, i.PosID, i.CustomerType,
       i.PaymentMethod, i.DeliveryType,
       i.DeliveryAddress.City AS City, i.DeliveryAddress.State AS State,
       i.DeliveryAddress.PinCode AS PinCode,
       li.ItemCode, li.ItemDescription, li.ItemPrice, li.ItemQty, li.TotalValue
FROM (SELECT *, unnest(InvoiceLineItems) AS li FROM invoices) AS i
