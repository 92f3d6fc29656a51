-- Listings with a price whose buy-box and offer stamps are both later than the fee stamp.
SELECT l.asin FROM listings l JOIN freshness f ON l.asin = f.asin
WHERE coalesce(l.comp_price, l.lowest_fba, l.lowest_merch) IS NOT NULL
  AND f.az_comp_price IS NOT NULL AND f.az_lowest_offer IS NOT NULL
  AND (f.az_fees IS NULL OR (f.az_comp_price > f.az_fees AND f.az_lowest_offer > f.az_fees))
