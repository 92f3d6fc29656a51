-- In-stock, free-shipping listings with positive net and rank ratio at most 0.1,
-- brand not restricted (trimmed, lower-cased; null passes) and not reviewed.
SELECT asin, wm_id, az_name, my_price, wm_price, fees_est, net, dept, salesrank
FROM listings l
WHERE wm_instock = true AND free_ship = true AND net > 0 AND salesrank IS NOT NULL AND salesrank <= 0.1
  AND NOT EXISTS (SELECT 1 FROM restricted_brands b WHERE lower(trim(b.brand)) = lower(trim(l.az_brand)))
  AND NOT EXISTS (SELECT 1 FROM manual_review m WHERE m.asin = l.asin)
