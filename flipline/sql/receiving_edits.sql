-- Received, cancelled, lost and notes overwritten from each purchase's last receiving edit.
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY edit_id DESC) AS rn
                 FROM sheet_edits WHERE sheet = 'receiving' AND purchase_id IS NOT NULL) WHERE rn = 1
)
SELECT p.purchase_id,
  CASE WHEN e.purchase_id IS NULL THEN p.received ELSE CASE WHEN regexp_full_match(trim(e.received), '[+-]?[0-9]+') THEN TRY_CAST(trim(e.received) AS INTEGER) END END AS received,
  CASE WHEN e.purchase_id IS NULL THEN p.cancelled ELSE CASE WHEN regexp_full_match(trim(e.cancelled), '[+-]?[0-9]+') THEN TRY_CAST(trim(e.cancelled) AS INTEGER) END END AS cancelled,
  CASE WHEN e.purchase_id IS NULL THEN p.lost ELSE CASE WHEN regexp_full_match(trim(e.lost), '[+-]?[0-9]+') THEN TRY_CAST(trim(e.lost) AS INTEGER) END END AS lost,
  CASE WHEN e.purchase_id IS NULL THEN p.notes ELSE e.notes END AS notes
FROM purchases p LEFT JOIN e ON p.purchase_id = e.purchase_id
