-- The 1000 items fetched longest ago, never-fetched last, with item-selection columns.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY fetched ASC NULLS LAST, wm_id) AS rank,
         wm_id, name, price, upc, model, brand, lower(in_stock) = 'available' AS stock, free_ship, fetched
  FROM source_catalog
) WHERE rank <= 1000
