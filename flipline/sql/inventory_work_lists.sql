-- Prices for every active SKU's ASIN, supply for every active SKU, fees for SKUs
-- whose prices were fetched at or after the start and whose fee was fetched before it.
SELECT DISTINCT 'comp_price' AS stage, asin AS key FROM skus WHERE discontinue IS NOT TRUE AND asin IS NOT NULL
UNION ALL
SELECT DISTINCT 'lowest_offer', asin FROM skus WHERE discontinue IS NOT TRUE AND asin IS NOT NULL
UNION ALL
SELECT 'supply', sku FROM skus WHERE discontinue IS NOT TRUE
UNION ALL
SELECT 'fees', s.sku FROM skus s JOIN freshness f ON s.asin = f.asin
WHERE f.az_comp_price >= TIMESTAMP '2024-06-01 00:00:00' AND f.az_lowest_offer >= TIMESTAMP '2024-06-01 00:00:00'
  AND f.az_fees < TIMESTAMP '2024-06-01 00:00:00'
