-- The candidate with the highest F1 per run and split, lowest cutoff on ties.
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
),
s AS (
  SELECT run_id, split, score AS v, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg, false AS cand
  FROM clean GROUP BY run_id, split, score
),
m AS (
  SELECT run_id, split, v, sum(pos) AS pos, sum(neg) AS neg, bool_or(cand) AS cand FROM (
    SELECT * FROM s UNION ALL SELECT run_id, split, threshold, 0, 0, true FROM cands
  ) AS x GROUP BY run_id, split, v
),
b AS (
  SELECT *,
    coalesce(sum(pos) OVER (PARTITION BY run_id, split ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_below,
    coalesce(sum(neg) OVER (PARTITION BY run_id, split ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
    sum(pos) OVER (PARTITION BY run_id, split) AS p_all,
    sum(neg) OVER (PARTITION BY run_id, split) AS n_all
  FROM m
),
sw AS (
  SELECT run_id, split, v AS threshold, CAST(p_all - pos_below AS BIGINT) AS tp, CAST(n_all - neg_below AS BIGINT) AS fp,
         CAST(pos_below AS BIGINT) AS fn, CAST(neg_below AS BIGINT) AS tn
  FROM b WHERE cand
),
swm AS (
  SELECT *,
    CAST(tp + tn AS DOUBLE) / (tp + fp + fn + tn) AS accuracy,
    CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (CAST(tp AS DOUBLE) / (tp + fn) + CAST(tn AS DOUBLE) / (tn + fp)) / 2.0
         WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) ELSE CAST(tn AS DOUBLE) / (tn + fp) END AS balanced_accuracy,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) END AS f1
  FROM sw
)
SELECT run_id, split, 'f1' AS metric, threshold, f1 AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, split ORDER BY f1 DESC, threshold ASC) AS r FROM swm
) AS t WHERE r = 1
