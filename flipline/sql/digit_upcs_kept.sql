-- The catalog without rows whose UPC is present but not all ASCII digits.
SELECT wm_id, upc FROM source_catalog
WHERE upc IS NULL OR regexp_full_match(upc, '[0-9]+')
