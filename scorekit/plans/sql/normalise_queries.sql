-- Trimmed query, blank flag, clamped hit count and defaulted region per request.
WITH nq AS (
  SELECT query_id, regexp_replace(query, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS query, regexp_replace(query, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '' AS blank,
         CAST(least(greatest(coalesce(max_results, 8), 1), 20) AS INTEGER) AS max_results,
         CASE WHEN region IS NULL OR regexp_replace(region, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '' THEN 'us-en' ELSE regexp_replace(region, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END AS region
  FROM search_requests
)
SELECT * FROM nq
