-- In-stock free-shipping listings with a fresh source item and a stale or missing buy-box stamp.
SELECT DISTINCT l.asin
FROM listings l JOIN freshness f ON l.asin = f.asin JOIN source_catalog c ON l.wm_id = c.wm_id
WHERE l.free_ship = true AND l.wm_instock = true
  AND c.fetched > TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 4 DAY
  AND (f.az_comp_price IS NULL OR f.az_comp_price < TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 42 HOUR)
