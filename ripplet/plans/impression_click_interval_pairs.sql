-- Impression and click pairs with the click 0 to 15 minutes after the impression.
WITH p AS ({impression_click_pairs})
SELECT * FROM p
WHERE ClickTime >= ImpressionTime AND ClickTime <= ImpressionTime + INTERVAL 15 MINUTE
