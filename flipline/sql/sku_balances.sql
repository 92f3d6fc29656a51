-- En-route and in-stock balance per SKU, clamped after summing; SKUs without lots keep theirs.
SELECT s.sku,
       CAST(CASE WHEN p.sku IS NULL THEN s.enroute ELSE greatest(0, p.e) END AS BIGINT) AS enroute,
       CAST(CASE WHEN p.sku IS NULL THEN s.stock ELSE greatest(0, p.s) END AS BIGINT) AS stock
FROM skus s
LEFT JOIN (
  SELECT sku,
         sum(coalesce(bought, 0) - coalesce(received, 0) - coalesce(cancelled, 0)) AS e,
         sum(coalesce(received, 0) - coalesce(packed, 0) - coalesce(returned, 0) - coalesce(lost, 0)
             - coalesce(diff_channel, 0)) AS s
  FROM purchases WHERE sku IS NOT NULL GROUP BY sku
) p ON p.sku = s.sku
