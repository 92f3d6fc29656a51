-- Every listing fee row, plus fee replies whose ASIN no listing has.
SELECT 'L' AS side, asin, fees_est, CAST(NULL AS BIGINT) AS seq FROM listings
UNION ALL
SELECT 'R', r.asin, CAST(r.total_fees AS DECIMAL(12, 2)), r.seq FROM fee_results r
WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.asin IS NOT DISTINCT FROM r.asin)
