-- Invoice messages that cannot be loaded, with the first reason that holds.
WITH judged AS (
  SELECT m.topic, m."partition", m."offset", d.InvoiceNumber,
         CASE WHEN m.value IS NULL OR NOT json_valid(decode(m.value)) OR json_type(decode(m.value)) <> 'OBJECT' THEN 'unreadable'
              WHEN d.InvoiceNumber IS NULL OR d.CreatedTime IS NULL THEN 'incomplete'
              WHEN round(abs(coalesce(d.TotalAmount, 0)
                             - coalesce(list_sum([coalesce(li.TotalValue, 0) FOR li IN d.InvoiceLineItems]), 0)), 6) > 0.01
              THEN 'wrong_total' END AS reason
  FROM invoice_messages m JOIN ({decoded_invoice_messages}) d USING ("partition", "offset")
)
SELECT topic, "partition", "offset", reason, InvoiceNumber FROM judged WHERE reason IS NOT NULL
