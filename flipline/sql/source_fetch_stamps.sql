-- Freshness with wm_data set to the linked source item's fetch time, floored to the second.
SELECT f.asin, coalesce(x.stamp, f.wm_data) AS wm_data
FROM freshness f
LEFT JOIN (SELECT l.asin, max(date_trunc('second', c.fetched)) AS stamp
           FROM listings l JOIN source_catalog c ON l.wm_id = c.wm_id
           WHERE c.fetched IS NOT NULL GROUP BY l.asin) x ON f.asin = x.asin
