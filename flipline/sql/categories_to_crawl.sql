-- Active, included leaves not resting after an empty result, numbered oldest search first.
SELECT full_id, last_searched,
       row_number() OVER (ORDER BY last_searched ASC NULLS LAST, full_id) AS ord
FROM taxonomy
WHERE active = true AND (include IS NULL OR include = 1)
  AND ((success IS NOT NULL AND success NOT IN ('4003', 'totalResults_value_is_0'))
       OR last_searched IS NULL
       OR last_searched < TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 30 DAY)
