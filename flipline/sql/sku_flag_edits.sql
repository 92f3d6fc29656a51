-- SKU handling flags overwritten from each SKU's last edit.
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY edit_id DESC) AS rn
                 FROM sheet_edits WHERE sheet = 'skus' AND sku IS NOT NULL) WHERE rn = 1
)
SELECT s.sku,
  CASE WHEN e.sku IS NULL THEN s.fragile ELSE CASE WHEN e.fragile IN ('TRUE','true','1') THEN true WHEN e.fragile IN ('FALSE','false','0') THEN false END END AS fragile,
  CASE WHEN e.sku IS NULL THEN s.polybag ELSE CASE WHEN e.polybag IN ('TRUE','true','1') THEN true WHEN e.polybag IN ('FALSE','false','0') THEN false END END AS polybag,
  CASE WHEN e.sku IS NULL THEN s.expire ELSE CASE WHEN e.expire IN ('TRUE','true','1') THEN true WHEN e.expire IN ('FALSE','false','0') THEN false END END AS expire,
  CASE WHEN e.sku IS NULL THEN s.ingredients ELSE CASE WHEN e.ingredients IN ('TRUE','true','1') THEN true WHEN e.ingredients IN ('FALSE','false','0') THEN false END END AS ingredients,
  CASE WHEN e.sku IS NULL THEN s.discontinue ELSE CASE WHEN e.discontinue IN ('TRUE','true','1') THEN true WHEN e.discontinue IN ('FALSE','false','0') THEN false END END AS discontinue,
  CASE WHEN e.sku IS NULL THEN s.edit ELSE CASE WHEN e.edit IN ('TRUE','true','1') THEN true WHEN e.edit IN ('FALSE','false','0') THEN false END END AS edit,
  CASE WHEN e.sku IS NULL THEN s.non_joliet ELSE CASE WHEN e.non_joliet IN ('TRUE','true','1') THEN true WHEN e.non_joliet IN ('FALSE','false','0') THEN false END END AS non_joliet
FROM skus s LEFT JOIN e ON s.sku = e.sku
