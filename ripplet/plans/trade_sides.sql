-- Each trade's amount routed to Buy or Sell by lower-cased type.
WITH t AS ({decoded_trades})
SELECT "partition", "offset", Type, Amount,
       CASE WHEN lower(Type) = 'buy' THEN CAST(Amount AS DOUBLE) ELSE 0.0 END AS Buy,
       CASE WHEN lower(Type) = 'sell' THEN CAST(Amount AS DOUBLE) ELSE 0.0 END AS Sell
FROM t
