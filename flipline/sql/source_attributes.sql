-- Source price and three-valued stock and shipping flags copied onto listings by wm_id.
SELECT l.asin,
       CASE WHEN c.wm_id IS NOT NULL THEN c.price ELSE l.wm_price END AS wm_price,
       CASE WHEN c.wm_id IS NOT NULL THEN
         CASE lower(c.in_stock) WHEN 'available' THEN true WHEN 'not available' THEN false END
         ELSE l.wm_instock END AS wm_instock,
       CASE WHEN c.wm_id IS NOT NULL THEN
         CASE lower(c.free_ship) WHEN 'true' THEN true WHEN 'false' THEN false END
         ELSE l.free_ship END AS free_ship
FROM listings l LEFT JOIN source_catalog c ON l.wm_id = c.wm_id
