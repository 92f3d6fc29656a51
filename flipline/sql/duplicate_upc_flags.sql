-- Every catalog row, flagged when another row carries the same non-null UPC.
SELECT c.wm_id, c.upc, coalesce(d.n > 1, false) AS dup
FROM source_catalog c
LEFT JOIN (SELECT upc, count(*) AS n FROM source_catalog WHERE upc IS NOT NULL GROUP BY upc) d
  ON c.upc = d.upc
