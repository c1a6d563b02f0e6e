-- Per-class precision, recall, F1 and support with accuracy, macro and weighted rows.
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
),
cls AS (
  SELECT run_id, split, '0' AS row_label, tn AS correct, tn + fn AS predicted, tn + fp AS support, n FROM counts
  UNION ALL
  SELECT run_id, split, '1', tp, tp + fp, tp + fn, n FROM counts
),
per AS (
  SELECT run_id, split, row_label, n, support,
         CASE WHEN predicted = 0 THEN 0.0 ELSE CAST(correct AS DOUBLE) / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE CAST(correct AS DOUBLE) / support END AS recall,
         CASE WHEN predicted + support = 0 THEN 0.0 ELSE CAST(2 * correct AS DOUBLE) / (predicted + support) END AS f1
  FROM cls WHERE support > 0 OR predicted > 0
)
SELECT run_id, split, row_label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM per
UNION ALL
SELECT run_id, split, 'accuracy', NULL, NULL, CAST(tp + tn AS DOUBLE) / n, n FROM counts
UNION ALL
SELECT run_id, split, 'macro avg', avg(precision), avg(recall), avg(f1), max(n) FROM per GROUP BY run_id, split
UNION ALL
SELECT run_id, split, 'weighted avg', sum(precision * support) / max(n), sum(recall * support) / max(n),
       sum(f1 * support) / max(n), max(n)
FROM per GROUP BY run_id, split
