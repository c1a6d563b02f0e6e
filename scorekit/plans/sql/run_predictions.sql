-- Each clean score with its run's cutoff and the 0/1 prediction (score >= cutoff).
WITH clean AS (
  SELECT run_id, lower(trim(split)) AS split, customer_id, label, score, scored_at
  FROM (SELECT DISTINCT * FROM run_scores) AS d
  WHERE score IS NOT NULL AND NOT isnan(score)
),
cut AS (
  SELECT DISTINCT run_id, coalesce(threshold, CAST(0.146465 AS DOUBLE)) AS threshold FROM run_log
),
pred AS (
  SELECT c.run_id, c.split, c.customer_id, c.label, c.score, t.threshold,
         CAST(c.score >= t.threshold AS INTEGER) AS prediction
  FROM clean AS c JOIN cut AS t ON c.run_id = t.run_id
)
SELECT * FROM pred
