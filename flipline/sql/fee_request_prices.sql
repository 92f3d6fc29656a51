-- Fee requests: listings due a fee estimate, priced by the selling-price rule, when that price is not zero.
WITH due AS (
  SELECT l.* FROM listings l JOIN freshness f ON l.asin = f.asin
  WHERE coalesce(l.comp_price, l.lowest_fba, l.lowest_merch) IS NOT NULL
    AND f.az_comp_price IS NOT NULL AND f.az_lowest_offer IS NOT NULL
    AND (f.az_fees IS NULL OR (f.az_comp_price > f.az_fees AND f.az_lowest_offer > f.az_fees))
), x AS (
  SELECT asin, my_price, nullif(comp_price, 0) AS c, nullif(lowest_fba, 0) AS f, nullif(lowest_merch, 0) AS m FROM due
), p AS (
  SELECT asin, CAST(coalesce(CASE WHEN f IS NOT NULL AND m IS NULL THEN f
                                  ELSE round_even(least(c, f, m * 1.15), 2) END, my_price) AS DECIMAL(12, 2)) AS price
  FROM x
)
SELECT asin, price FROM p WHERE price IS NOT NULL AND price <> 0
