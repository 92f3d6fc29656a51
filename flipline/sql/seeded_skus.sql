-- Stored SKUs plus one row per new SKU from its first non-omitted purchase.
SELECT sku, asin, wm_id, wm_name, az_name FROM skus
UNION ALL
SELECT sku, asin, wm_id, wm_name, az_name FROM (
  SELECT p.*, row_number() OVER (PARTITION BY sku ORDER BY purchase_id) AS rn
  FROM purchases p
  WHERE sku IS NOT NULL AND omit_from_skus IS NOT TRUE
    AND NOT EXISTS (SELECT 1 FROM skus s WHERE s.sku = p.sku)
) WHERE rn = 1
