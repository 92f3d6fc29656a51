-- Marketplace calls per minute, one column per operation.
WITH c AS (SELECT DISTINCT date_trunc('minute', fetched_at) AS minute, kind, seq FROM responses
           WHERE kind IN ('match_xml', 'price_xml', 'offers_xml', 'supply_xml', 'report_list_xml', 'report_xml', 'report_tsv'))
SELECT minute,
       count(*) FILTER (WHERE kind = 'match_xml') AS match_xml,
       count(*) FILTER (WHERE kind = 'price_xml') AS price_xml,
       count(*) FILTER (WHERE kind = 'offers_xml') AS offers_xml,
       count(*) FILTER (WHERE kind = 'supply_xml') AS supply_xml,
       count(*) FILTER (WHERE kind = 'report_list_xml') AS report_list_xml,
       count(*) FILTER (WHERE kind = 'report_xml') AS report_xml,
       count(*) FILTER (WHERE kind = 'report_tsv') AS report_tsv
FROM c GROUP BY minute
