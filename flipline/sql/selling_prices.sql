-- Selling price: FBA alone wins without a merchant price; else the least present of
-- buy box, FBA and 1.15 x merchant, half-even to cents; none present keeps the stored price.
WITH x AS (
  SELECT asin, my_price, nullif(comp_price, 0) AS c, nullif(lowest_fba, 0) AS f, nullif(lowest_merch, 0) AS m
  FROM listings
)
SELECT asin,
       CAST(coalesce(CASE WHEN f IS NOT NULL AND m IS NULL THEN f
                          ELSE round_even(least(c, f, m * 1.15), 2) END, my_price) AS DECIMAL(12, 2)) AS my_price
FROM x
