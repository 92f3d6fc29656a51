-- Restricted brands after the brand sheet's upsert, missing check dates set to as_of's date.
WITH e AS (
  SELECT brand, checked_date FROM (
    SELECT brand, checked_date, row_number() OVER (PARTITION BY brand ORDER BY edit_id DESC) AS rn
    FROM sheet_edits WHERE sheet = 'brands' AND brand IS NOT NULL AND trim(brand) <> '') WHERE rn = 1
), typed AS (
  SELECT brand, CASE WHEN regexp_full_match(trim(checked_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN TRY_CAST(try_strptime(trim(checked_date), '%m/%d/%Y') AS DATE) END AS checked_date
  FROM e
)
SELECT brand, coalesce(checked_date, DATE '2024-06-01') AS checked_date FROM typed
UNION ALL
SELECT b.brand, coalesce(b.checked_date, DATE '2024-06-01') FROM restricted_brands b
WHERE NOT EXISTS (SELECT 1 FROM typed t WHERE t.brand = b.brand)
