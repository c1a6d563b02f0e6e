-- Each non-blank request's hits with its max_results lowest ranks.
WITH nq AS (
  SELECT query_id, regexp_replace(query, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS query, regexp_replace(query, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '' AS blank,
         CAST(least(greatest(coalesce(max_results, 8), 1), 20) AS INTEGER) AS max_results,
         CASE WHEN region IS NULL OR regexp_replace(region, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '' THEN 'us-en' ELSE regexp_replace(region, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') END AS region
  FROM search_requests
),
nh AS (
  SELECT DISTINCT ON (query_id, rank) query_id, rank, coalesce(nullif(title, ''), '') AS title,
         coalesce(nullif(href, ''), nullif(url, ''), '') AS url, coalesce(nullif(body, ''), '') AS snippet
  FROM search_hits
),
wr AS (
  SELECT nh.query_id, nh.rank, nh.title, nh.url, nh.snippet, nq.region
  FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY rank) AS pos FROM nh) AS nh
  JOIN nq ON nh.query_id = nq.query_id
  WHERE NOT nq.blank AND nh.pos <= nq.max_results
)
SELECT * FROM wr
