-- Each experiment's number of runs and its run with the highest test AUC (lower run on ties).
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
s AS (
  SELECT run_id, split, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM clean GROUP BY run_id, split, score
),
b AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, split ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM s
),
auc AS (
  SELECT run_id, split,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
      sum(CAST(pos AS DOUBLE) * (CAST(neg_below AS DOUBLE) + CAST(neg AS DOUBLE) / 2)) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE))
    END AS roc_auc
  FROM b GROUP BY run_id, split
),
cls AS (
  SELECT run_id, split, tn AS correct, tn + fn AS predicted, tn + fp AS support, n FROM counts
  UNION ALL
  SELECT run_id, split, tp, tp + fp, tp + fn, n FROM counts
),
f1w AS (
  SELECT run_id, split,
    sum(CASE WHEN predicted + support = 0 THEN 0.0 ELSE CAST(2 * correct AS DOUBLE) / (predicted + support) END * support) / max(n) AS f1_w
  FROM cls WHERE support > 0 OR predicted > 0 GROUP BY run_id, split
),
ps AS (
  SELECT c.run_id, c.split, CAST(c.tp + c.tn AS DOUBLE) / c.n AS accuracy, a.roc_auc, f.f1_w
  FROM counts AS c LEFT JOIN auc AS a ON c.run_id = a.run_id AND c.split = a.split
  LEFT JOIN f1w AS f ON c.run_id = f.run_id AND c.split = f.split
),
sides AS (
  SELECT ps.*, CASE WHEN split = 'test' THEN 'test' WHEN split = 'train' THEN 'train'
                    WHEN split = 'fit' AND NOT bool_or(split = 'train') OVER (PARTITION BY run_id) THEN 'train' END AS side
  FROM ps
),
j AS (
  SELECT r.run_id, r.experiment, r.run,
    max(accuracy) FILTER (WHERE side = 'train') AS train_accuracy, max(roc_auc) FILTER (WHERE side = 'train') AS train_roc_auc,
    max(accuracy) FILTER (WHERE side = 'test') AS test_accuracy, max(roc_auc) FILTER (WHERE side = 'test') AS test_roc_auc,
    max(f1_w) FILTER (WHERE side = 'test') AS test_f1_w
  FROM (SELECT DISTINCT run_id, experiment, run FROM run_log) AS r LEFT JOIN sides ON r.run_id = sides.run_id
  GROUP BY r.run_id, r.experiment, r.run
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY test_roc_auc DESC, run ASC) AS r
  FROM j WHERE test_roc_auc IS NOT NULL
)
SELECT e.experiment, e.runs, ranked.run_id, ranked.run, ranked.test_roc_auc
FROM (SELECT experiment, count(*) AS runs FROM j GROUP BY experiment) AS e
LEFT JOIN ranked ON e.experiment = ranked.experiment AND ranked.r = 1
