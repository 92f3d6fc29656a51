-- SKU ASINs not among purchases noted hazmat or restricted, with NOT IN semantics.
SELECT DISTINCT asin FROM skus
WHERE asin IS NOT NULL
  AND asin NOT IN (SELECT asin FROM purchases
                   WHERE lower(notes) LIKE '%hazmat%' OR lower(notes) LIKE '%restricted%')
