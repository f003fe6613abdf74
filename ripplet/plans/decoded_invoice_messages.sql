-- Every invoice message decoded with the invoice schema; malformed values
-- give all-null fields.
WITH m AS (
  SELECT "partition", "offset",
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS j
  FROM invoice_messages
), d AS (
  SELECT "partition", "offset",
         json_transform(j, '{"InvoiceNumber":"VARCHAR","CreatedTime":"BIGINT","StoreID":"VARCHAR",
           "PosID":"VARCHAR","CashierID":"VARCHAR","CustomerType":"VARCHAR","CustomerCardNo":"VARCHAR",
           "TotalAmount":"DOUBLE","NumberOfItems":"INTEGER","PaymentMethod":"VARCHAR","CGST":"DOUBLE",
           "SGST":"DOUBLE","CESS":"DOUBLE","DeliveryType":"VARCHAR",
           "DeliveryAddress":{"AddressLine":"VARCHAR","City":"VARCHAR","State":"VARCHAR",
             "PinCode":"VARCHAR","ContactNumber":"VARCHAR"},
           "InvoiceLineItems":[{"ItemCode":"VARCHAR","ItemDescription":"VARCHAR","ItemPrice":"DOUBLE",
             "ItemQty":"INTEGER","TotalValue":"DOUBLE"}]}') AS r
  FROM m
)
SELECT "partition", "offset", r.InvoiceNumber, r.CreatedTime, r.StoreID, r.PosID, r.CashierID,
       r.CustomerType, r.CustomerCardNo, r.TotalAmount, r.NumberOfItems, r.PaymentMethod,
       r.CGST, r.SGST, r.CESS, r.DeliveryType, r.DeliveryAddress, r.InvoiceLineItems
FROM d
