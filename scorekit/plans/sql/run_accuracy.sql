-- Accuracy per run and split.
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
),
counts AS (
  SELECT run_id, split, count(*) AS n,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM pred GROUP BY run_id, split
)
SELECT run_id, split, CAST(tp + tn AS DOUBLE) / n AS accuracy FROM counts
