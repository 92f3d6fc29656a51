-- Net profit; null on a failed fee estimate or a missing term.
SELECT asin, CAST(CASE WHEN fees_est <> -1.00 THEN my_price - wm_price - fees_est END AS DECIMAL(12, 2)) AS net
FROM listings
