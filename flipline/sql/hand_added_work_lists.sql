-- Work lists for listings of looked-up source ids, relative to a start a week before as_of.
WITH ids AS (SELECT DISTINCT TRY_CAST(trim(id) AS BIGINT) AS wm_id
             FROM (SELECT unnest(request_ids) AS id FROM responses WHERE kind = 'lookup_json')),
f AS (SELECT l.asin, fr.* EXCLUDE (asin) FROM listings l JOIN freshness fr ON l.asin = fr.asin
      WHERE l.wm_id IN (SELECT wm_id FROM ids)),
s AS (SELECT TIMESTAMP '2024-05-25 00:00:00' AS start)
SELECT DISTINCT 'comp_price' AS stage, asin FROM f, s
WHERE match_to_az >= start AND (az_comp_price IS NULL OR az_comp_price < start)
UNION
SELECT DISTINCT 'lowest_offer', asin FROM f, s
WHERE match_to_az >= start AND (az_lowest_offer IS NULL OR az_lowest_offer < start)
UNION
SELECT DISTINCT 'fees', asin FROM f, s
WHERE az_comp_price >= start AND az_lowest_offer >= start AND (az_fees IS NULL OR az_fees < start)
