-- Catalog rows whose UPC is 1 to 12 ASCII digits, zero-padded to 12.
SELECT wm_id, lpad(upc, 12, '0') AS upc
FROM source_catalog
WHERE regexp_full_match(upc, '[0-9]{1,12}')
