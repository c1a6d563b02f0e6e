-- Scheme and host of each queued URL as the fetch guard parses them, and the first failed check.
WITH c AS (SELECT request_id, url, regexp_replace(regexp_replace(url, '[\t\r\n]', '', 'g'), '^[\x00-\x20]+', '') AS cu FROM url_queue),
p AS (
  SELECT request_id, url, lower(regexp_extract(cu, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) AS scheme,
         lower(regexp_extract(cu, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#]*@)?(?:\[([^\]/?#]*)|([^:/?#]*))', 1) || regexp_extract(cu, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#]*@)?(?:\[([^\]/?#]*)|([^:/?#]*))', 2)) AS host
  FROM c
)
SELECT request_id, url, scheme, host,
       CASE WHEN scheme NOT IN ('http', 'https') THEN 'scheme' WHEN host = '' THEN 'no host' END IS NULL AS allowed,
       CASE WHEN scheme NOT IN ('http', 'https') THEN 'scheme' WHEN host = '' THEN 'no host' END AS reason
FROM p
