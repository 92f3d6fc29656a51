-- Stored expiry lots as editable text, plus the first lot.
SELECT purchase_id,
       array_to_string(list_transform(expire, lambda x: strftime(x.expires, '%m/%d/%Y') || ':' || coalesce(CAST(x.qty AS VARCHAR), '')), ', ') AS text,
       CASE WHEN len(expire) > 0 THEN strftime(expire[1].expires, '%m/%d/%Y') || ':' || coalesce(CAST(expire[1].qty AS VARCHAR), '') END AS first
FROM purchases
