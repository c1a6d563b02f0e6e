-- Clean run scores: distinct rows with a numeric score, split trimmed and lower-cased.
WITH clean AS (
  SELECT run_id, lower(trim(split)) AS split, customer_id, label, score, scored_at
  FROM (SELECT DISTINCT * FROM run_scores) AS d
  WHERE score IS NOT NULL AND NOT isnan(score)
)
SELECT * FROM clean
