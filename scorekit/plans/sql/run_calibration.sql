-- Rows, mean score and observed positive rate per run, split and tenth of [0, 1].
WITH clean AS (
  SELECT run_id, lower(trim(split)) AS split, customer_id, label, score, scored_at
  FROM (SELECT DISTINCT * FROM run_scores) AS d
  WHERE score IS NOT NULL AND NOT isnan(score)
)
SELECT run_id, split, CAST(least(floor(score * 10.0), 9) AS INTEGER) AS bin,
       count(*) AS n, avg(score) AS mean_score, avg(CAST(label AS DOUBLE)) AS positive_rate
FROM clean GROUP BY ALL
