WITH titles AS (
  SELECT asin, az_name, list_distinct(list_transform(regexp_extract_all(az_name, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS t
  FROM listings WHERE asin IS NOT NULL AND az_name IS NOT NULL),
items AS (
  SELECT row_number() OVER () AS item, wm_id, name, list_distinct(list_transform(regexp_extract_all(name, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS n
  FROM source_catalog c
  WHERE name IS NOT NULL AND NOT coalesce(regexp_full_match(upc, '[0-9]{1,12}'), false)
    AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.wm_id = c.wm_id)),
shared AS (
  SELECT item, asin, az_name, len(n) + len(t) AS both_sizes, len(list_intersect(n, t)) AS s FROM items, titles),
best AS (
  SELECT item, asin, az_name, s / (both_sizes - s) AS score FROM shared WHERE 3 * s >= both_sizes AND s > 0
  QUALIFY row_number() OVER (PARTITION BY item ORDER BY score DESC, asin, az_name) = 1)
SELECT wm_id, name, asin, az_name, score FROM items LEFT JOIN best USING (item)
