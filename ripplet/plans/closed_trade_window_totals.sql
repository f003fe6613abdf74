-- Trade window totals for windows ending at or before the watermark
-- (latest event time minus 30 minutes).
WITH w AS ({trade_window_totals}),
t AS ({decoded_trades})
SELECT w.* FROM w
WHERE w."end" <= (SELECT max(CreatedTime) FROM t) - INTERVAL 30 MINUTE
