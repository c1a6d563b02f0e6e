"""Decision-threshold tuning: candidate cutoffs, the metric sweep, the best cutoff.

Candidates per group are ``n_grid`` points evenly spaced on [0, 1] merged with
``min(n_grid, 50)`` points over the group's observed score range. Point ``i`` of
``m`` from ``a`` to ``b`` is ``a + i * ((b - a) / (m - 1))`` in double precision
and the last point is exactly ``b``.

The sweep does not rescan the scores once per candidate. Candidates are added to
the per-distinct-score count table as rows of zero weight; one prefix-sum pass
then gives, for every candidate ``t``, the positives and negatives scoring below
``t``, so ``tp = P - pos_below`` and ``fp = N - neg_below``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorekit.operators.metrics import METRIC_EXPRS, normalise_metric, score_counts, with_metrics
from scorekit.operators.ranking import below_sums, quantile_bucket

DEFAULT_GRID = 199
RANGE_GRID_CAP = 50
SWEEP_BUCKETS = 1024


def _grid(lo, hi, m: int):
    """Array column of ``m`` evenly spaced doubles from lo to hi, the last exactly hi."""
    if m <= 1:
        return F.array(hi.cast("double"))
    step = (hi - lo) / F.lit(float(m - 1))
    i = F.sequence(F.lit(0), F.lit(m - 1))
    return F.transform(i, lambda x: F.when(x == m - 1, hi.cast("double"))
                       .otherwise(lo + x.cast("double") * step))


def threshold_candidates(scored: DataFrame, by: list[str], score: str = "score",
                         n_grid: int = DEFAULT_GRID) -> DataFrame:
    """One row per group and distinct candidate cutoff (column ``threshold``)."""
    ranges = scored.groupBy(*by).agg(F.min(score).cast("double").alias("_lo"),
                                     F.max(score).cast("double").alias("_hi"))
    fixed = _grid(F.lit(0.0), F.lit(1.0), n_grid)
    ranged = _grid(F.col("_lo"), F.col("_hi"), min(n_grid, RANGE_GRID_CAP))
    return (ranges.select(*by, F.explode(F.array_union(fixed, ranged)).alias("threshold"))
            .select(*by, "threshold"))


def threshold_sweep(scored: DataFrame, by: list[str], label: str = "label", score: str = "score",
                    n_grid: int = DEFAULT_GRID, candidates: DataFrame | None = None) -> DataFrame:
    """tp, fp, fn, tn, accuracy, balanced_accuracy and f1 per group and candidate,
    predicting 1 where score >= threshold. An empty ``by`` sweeps the whole table."""
    if not by:
        whole = F.lit(0).alias("_all")
        cands = None if candidates is None else candidates.select("*", whole)
        return threshold_sweep(scored.select("*", whole), ["_all"], label, score, n_grid, cands).drop("_all")
    counts = score_counts(scored, by, label, score)
    per_score = counts.withColumnRenamed(score, "_v").withColumn("_cand", F.lit(False))
    if candidates is None:
        # Ranges come from the per-score table: the scored rows are not scanned again.
        candidates = threshold_candidates(counts, by, score, n_grid)
    cands = candidates.select(*by, F.col("threshold").alias("_v"), F.lit(0).cast("long").alias("pos"),
                              F.lit(0).cast("long").alias("neg"), F.lit(True).alias("_cand"))
    merged = (per_score.unionByName(cands).groupBy(*by, "_v")
              .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.max("_cand").alias("_cand")))
    below = below_sums(merged, by, "_v", ["pos", "neg"], quantile_bucket(per_score, "_v", SWEEP_BUCKETS))
    totals = per_score.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    swept = (below.filter("_cand").join(totals, on=by, how="inner")
             .select(*by, F.col("_v").alias("threshold"),
                     (F.col("_P") - F.col("pos_below")).cast("long").alias("tp"),
                     (F.col("_N") - F.col("neg_below")).cast("long").alias("fp"),
                     F.col("pos_below").cast("long").alias("fn"),
                     F.col("neg_below").cast("long").alias("tn")))
    return with_metrics(swept)


def best_threshold(sweep: DataFrame, by: list[str], metric: str = "f1") -> DataFrame:
    """The candidate with the highest metric per group, the lowest cutoff winning ties."""
    name = normalise_metric(metric)
    value = METRIC_EXPRS[name]()
    w = Window.partitionBy(*by).orderBy(F.desc_nulls_last("_m"), F.asc("threshold"))
    return (sweep.withColumn("_m", value).withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select(*by, F.lit(name).alias("metric"), "threshold", F.col("_m").alias("value")))
