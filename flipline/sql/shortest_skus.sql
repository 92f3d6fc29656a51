-- Each purchase with the shortest existing SKU of its ASIN, if any.
SELECT p.purchase_id, p.asin, coalesce(s.sku, p.sku) AS sku
FROM purchases p
LEFT JOIN (SELECT asin, sku FROM (
             SELECT asin, sku, row_number() OVER (PARTITION BY asin ORDER BY length(sku), sku) AS rn
             FROM skus WHERE asin IS NOT NULL) WHERE rn = 1) s
  ON p.asin = s.asin
