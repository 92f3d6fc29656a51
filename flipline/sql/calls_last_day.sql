-- Calls in buckets starting within 24 hours before as_of, and whether the budget is reached.
WITH b AS (
  SELECT date_trunc('hour', fetched_at) + to_minutes(CAST(floor(minute(fetched_at) / 5) * 5 AS BIGINT)) AS bucket_start,
         count(DISTINCT seq) AS n
  FROM responses
  WHERE kind IN ('search_json', 'keyword_json', 'search_xml', 'lookup_json', 'taxonomy_xml') AND payload IS NOT NULL
  GROUP BY 1
)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS used, coalesce(sum(n), 0) >= 4750 AS over_budget
FROM b WHERE bucket_start > TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 24 HOUR
