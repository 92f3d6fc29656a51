-- Owned SKUs with their stock, and purchase lots still en route or in stock.
SELECT 'owned' AS view, sku AS id, asin, CAST(stock AS BIGINT) AS qty FROM skus WHERE discontinue IS NOT TRUE
UNION ALL
SELECT 'en_route', purchase_id, asin,
       CAST(coalesce(bought, 0) - coalesce(received, 0) - coalesce(cancelled, 0) AS BIGINT)
FROM purchases WHERE coalesce(bought, 0) - coalesce(received, 0) - coalesce(cancelled, 0) > 0
UNION ALL
SELECT 'in_stock', purchase_id, asin,
       CAST(coalesce(received, 0) - coalesce(packed, 0) - coalesce(returned, 0) - coalesce(lost, 0) - coalesce(diff_channel, 0) AS BIGINT)
FROM purchases
WHERE coalesce(received, 0) - coalesce(packed, 0) - coalesce(returned, 0) - coalesce(lost, 0) - coalesce(diff_channel, 0) > 0
