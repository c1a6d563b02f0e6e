-- Cumulative gains and lift at every distinct score used as cutoff, groups with a positive.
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
SELECT run_id, split, score AS threshold,
  CAST(p_all - pos_below + n_all - neg_below AS DOUBLE) / (p_all + n_all) AS predicted_share,
  CAST(p_all - pos_below AS DOUBLE) / p_all AS captured_share,
  (CAST(p_all - pos_below AS DOUBLE) / (p_all - pos_below + n_all - neg_below)) / (CAST(p_all AS DOUBLE) / (p_all + n_all)) AS lift
FROM b WHERE p_all > 0
