-- Fee replies as observations: echoed price and total fee, -1.00 on an item error.
SELECT seq, asin, listing_price AS my_price,
       CAST(CASE WHEN error_code <> '' THEN -1.00 ELSE total_fees END AS DECIMAL(12, 2)) AS fees_est
FROM fee_results
