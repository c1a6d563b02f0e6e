-- Exact ROC AUC per run and split, ties counting one half.
WITH clean AS (
  SELECT run_id, lower(trim(split)) AS split, customer_id, label, score, scored_at
  FROM (SELECT DISTINCT * FROM run_scores) AS d
  WHERE score IS NOT NULL AND NOT isnan(score)
),
s AS (
  SELECT run_id, split, score,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM clean GROUP BY run_id, split, score
),
b AS (
  SELECT *,
    coalesce(sum(pos) OVER (PARTITION BY run_id, split ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_below,
    coalesce(sum(neg) OVER (PARTITION BY run_id, split ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
    sum(pos) OVER (PARTITION BY run_id, split) AS p_all,
    sum(neg) OVER (PARTITION BY run_id, split) AS n_all
  FROM s
)
SELECT run_id, split, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
    sum(CAST(pos AS DOUBLE) * (CAST(neg_below AS DOUBLE) + CAST(neg AS DOUBLE) / 2)) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE))
  END AS roc_auc
FROM b GROUP BY run_id, split
