-- Catalog items whose ids were requested by lookups.
SELECT wm_id, name, price, upc, model, brand, lower(in_stock) = 'available' AS stock, free_ship
FROM source_catalog
WHERE wm_id IN (SELECT TRY_CAST(trim(id) AS BIGINT) FROM (SELECT unnest(request_ids) AS id FROM responses WHERE kind = 'lookup_json'))
