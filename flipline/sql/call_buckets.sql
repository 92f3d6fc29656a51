-- Source-retailer calls that returned data, per 5-minute bucket within the hour.
SELECT date_trunc('hour', fetched_at) + to_minutes(CAST(floor(minute(fetched_at) / 5) * 5 AS BIGINT)) AS bucket_start,
       count(DISTINCT seq) AS num_queries
FROM responses
WHERE kind IN ('search_json', 'keyword_json', 'search_xml', 'lookup_json', 'taxonomy_xml') AND payload IS NOT NULL
GROUP BY 1
