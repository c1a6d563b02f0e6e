-- Candidate cutoffs: 199 points on [0, 1] and 50 over the observed score range.
WITH clean AS (
  SELECT run_id, lower(trim(split)) AS split, customer_id, label, score, scored_at
  FROM (SELECT DISTINCT * FROM run_scores) AS d
  WHERE score IS NOT NULL AND NOT isnan(score)
),
rng AS (SELECT run_id, split, min(score) AS lo, max(score) AS hi FROM clean GROUP BY run_id, split),
cands AS (
  SELECT DISTINCT run_id, split, threshold FROM (
    SELECT run_id, split,
      CASE WHEN i = 198 THEN CAST(1 AS DOUBLE)
           ELSE CAST(0 AS DOUBLE) + CAST(i AS DOUBLE) * ((CAST(1 AS DOUBLE) - CAST(0 AS DOUBLE)) / CAST(198 AS DOUBLE)) END AS threshold
    FROM rng, range(0, 199) AS g(i)
    UNION ALL
    SELECT run_id, split,
      CASE WHEN i = 49 THEN hi ELSE lo + CAST(i AS DOUBLE) * ((hi - lo) / CAST(49 AS DOUBLE)) END
    FROM rng, range(0, 50) AS g(i)
  ) AS u
)
SELECT * FROM cands
