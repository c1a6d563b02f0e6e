-- title, url (href first) and snippet per distinct (query_id, rank), '' for missing values.
WITH nh AS (
  SELECT DISTINCT ON (query_id, rank) query_id, rank, coalesce(nullif(title, ''), '') AS title,
         coalesce(nullif(href, ''), nullif(url, ''), '') AS url, coalesce(nullif(body, ''), '') AS snippet
  FROM search_hits
)
SELECT * FROM nh
