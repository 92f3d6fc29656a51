-- last_matched set from the latest UPC match request naming the item's clean UPC.
WITH r AS (
  SELECT upc, date_trunc('second', max(fetched_at)) AS stamp
  FROM (SELECT unnest(request_ids) AS upc, fetched_at FROM responses WHERE kind = 'match_xml' AND request_key = 'UPC')
  GROUP BY upc
)
SELECT c.wm_id, coalesce(r.stamp, c.last_matched) AS last_matched
FROM source_catalog c
LEFT JOIN r ON CASE WHEN regexp_full_match(c.upc, '[0-9]{1,12}') THEN lpad(c.upc, 12, '0') END = r.upc
