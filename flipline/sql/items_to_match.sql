-- Items with a UPC, not flagged duplicate, never matched or matched over 30 days before as_of.
SELECT wm_id FROM source_catalog
WHERE upc IS NOT NULL AND dup = false
  AND (last_matched IS NULL OR last_matched < TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 30 DAY)
