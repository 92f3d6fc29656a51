-- Stored expiry lots for the purchase ids of expiry edits, numbered in edit order.
WITH l AS (SELECT row_number() OVER (ORDER BY edit_id) AS ord, purchase_id FROM sheet_edits WHERE sheet = 'expiry')
SELECT l.ord, l.purchase_id, p.expire FROM l JOIN purchases p ON l.purchase_id = p.purchase_id
