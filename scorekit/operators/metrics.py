"""Classification metrics over scored rows, grouped by any key columns.

Every metric derives from one grouped count pass (partial aggregation before the
shuffle), so a report over many runs and splits costs one scan. Exact AUC and the
ROC / precision-recall curves need, per distinct score, the counts below it; they
use the bucketed prefix sums of :mod:`scorekit.operators.ranking` so a large group
is never sorted in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.operators.joins import sized_broadcast
from scorekit.operators.ranking import below_sums, edge_bucket, quantile_bucket, quantiles

SCORE_BUCKETS = 1024


def _div(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(pred: DataFrame, by: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """n, tp, fp, fn, tn per group."""
    y, p = F.col(label), F.col(prediction)
    return pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def accuracy_expr() -> Column:
    return _div(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))


def f1_expr() -> Column:
    """Churn-class F1, 0 when there are no positive labels and no positive predictions."""
    return _div(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def balanced_accuracy_expr() -> Column:
    """Mean recall over the classes present among the labels, as one fraction."""
    # Doubles: the products of two counts may not fit a BIGINT.
    pos = (F.col("tp") + F.col("fn")).cast("double")
    neg = (F.col("tn") + F.col("fp")).cast("double")
    both = (F.col("tp") * neg + F.col("tn") * pos) / (2 * pos * neg)
    return (F.when((pos > 0) & (neg > 0), both)
            .when(pos > 0, F.col("tp") / pos)
            .when(neg > 0, F.col("tn") / neg))


METRIC_EXPRS = {
    "accuracy": accuracy_expr,
    "balanced_accuracy": balanced_accuracy_expr,
    "f1": f1_expr,
}


def normalise_metric(name: str) -> str:
    key = (name or "").strip().lower()
    if key not in METRIC_EXPRS:
        raise ValueError(f"unknown metric {name!r}; expected one of {sorted(METRIC_EXPRS)}")
    return key


def with_metrics(counts: DataFrame) -> DataFrame:
    return (counts.withColumn("accuracy", accuracy_expr())
            .withColumn("balanced_accuracy", balanced_accuracy_expr())
            .withColumn("f1", f1_expr()))


def classification_report(counts: DataFrame, by: list[str]) -> DataFrame:
    """Per class precision, recall, F1 and support, then accuracy, macro and weighted rows.

    Classes are those present among the labels or the predictions of a group.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn

    def cls(name: str, correct: Column, predicted: Column, support: Column) -> Column:
        precision = _div(correct, predicted)
        recall = _div(correct, support)
        f1 = _div(2 * correct, predicted + support)
        return F.when((support > 0) | (predicted > 0), F.struct(
            F.lit(name).alias("row_label"), precision.alias("precision"), recall.alias("recall"),
            f1.alias("f1"), support.cast("long").alias("support")))

    rows = counts.select(*by, "tp", "fp", "fn", "tn",
                         cls("0", tn, tn + fn, tn + fp).alias("c0"),
                         cls("1", tp, tp + fp, tp + fn).alias("c1"))
    classes = F.filter(F.array("c0", "c1"), lambda x: x.isNotNull())
    k = F.size(classes).cast("double")

    def mean(field: str) -> Column:
        return F.aggregate(classes, F.lit(0.0), lambda acc, x: acc + x[field]) / k

    def weighted(field: str) -> Column:
        return F.aggregate(classes, F.lit(0.0), lambda acc, x: acc + x[field] * x["support"]) / n.cast("double")

    summary = F.array(
        F.struct(F.lit("accuracy").alias("row_label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), _div(tp + tn, n).alias("f1"),
                 n.cast("long").alias("support")),
        F.struct(F.lit("macro avg").alias("row_label"), mean("precision").alias("precision"),
                 mean("recall").alias("recall"), mean("f1").alias("f1"), n.cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("row_label"), weighted("precision").alias("precision"),
                 weighted("recall").alias("recall"), weighted("f1").alias("f1"), n.cast("long").alias("support")),
    )
    return (rows.select(*by, F.explode(F.concat(classes, summary)).alias("_r"))
            .select(*by, "_r.row_label", "_r.precision", "_r.recall", "_r.f1", "_r.support"))


def score_counts(scored: DataFrame, by: list[str], label: str = "label", score: str = "score",
                 materialise: bool = True) -> DataFrame:
    """Positives and negatives per group and distinct score.

    Checkpointed by default: everything after it (ranges, totals, prefix sums)
    reads this table, which has one row per distinct score, so the scored rows are
    scanned once. Callers whose input is already cached may skip the write.
    """
    counts = scored.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"))
    return counts.checkpoint() if materialise else counts


def roc_auc(scored: DataFrame, by: list[str], label: str = "label", score: str = "score",
            n_buckets: int = SCORE_BUCKETS, materialise: bool = True) -> DataFrame:
    """Exact ROC AUC per group, ties counting one half; null when a class is absent.

    positives, negatives and roc_auc per group.
    """
    return roc_auc_from_counts(score_counts(scored, by, label, score, materialise), by, score, n_buckets)


def roc_auc_from_counts(per_score: DataFrame, by: list[str], score: str = "score",
                        n_buckets: int = SCORE_BUCKETS) -> DataFrame:
    """ROC AUC from a per-(group, distinct score) table of ``pos`` and ``neg`` counts."""
    below = below_sums(per_score, by, score, ["neg"], quantile_bucket(per_score, score, n_buckets))
    term = F.col("pos").cast("double") * (F.col("neg_below").cast("double") + F.col("neg").cast("double") / 2.0)
    agg = below.groupBy(*by).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(term).alias("_u"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select(*by, "positives", "negatives", auc.alias("roc_auc"))


def confusion_from_counts(per_score: DataFrame, by: list[str], cutoff, score: str = "score") -> DataFrame:
    """n, tp, fp, fn, tn per group from per-score counts, predicting 1 where score >= cutoff.

    A prediction depends only on the group's cutoff and the score, so the small
    per-score table answers it without another pass over the scored rows.
    """
    hit = F.col(score) >= cutoff
    return per_score.groupBy(*by).agg(
        (F.sum("pos") + F.sum("neg")).cast("long").alias("n"),
        F.sum(F.when(hit, F.col("pos")).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(hit, F.col("neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~hit, F.col("pos")).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(~hit, F.col("neg")).otherwise(0)).cast("long").alias("tn"))


def _curve_base(scored: DataFrame, by: list[str], label: str, score: str, n_buckets: int) -> DataFrame:
    if not by:
        return _curve_base(scored.withColumn("_all", F.lit(0)), ["_all"], label, score, n_buckets).drop("_all")
    per_score = score_counts(scored, by, label, score)
    below = below_sums(per_score, by, score, ["pos", "neg"], quantile_bucket(per_score, score, n_buckets))
    totals = per_score.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return (below.join(totals, on=by, how="inner")
            .withColumn("tp", F.col("P") - F.col("pos_below"))
            .withColumn("fp", F.col("N") - F.col("neg_below")))


def roc_curve(scored: DataFrame, by: list[str], label: str = "label", score: str = "score",
              n_buckets: int = SCORE_BUCKETS) -> DataFrame:
    """tpr, fpr and predicted at every distinct score used as cutoff (score >= s);
    groups with both classes only."""
    base = _curve_base(scored, by, label, score, n_buckets).filter((F.col("P") > 0) & (F.col("N") > 0))
    return base.select(*by, F.col(score).alias("threshold"),
                       (F.col("tp") / F.col("P")).alias("tpr"), (F.col("fp") / F.col("N")).alias("fpr"),
                       (F.col("tp") + F.col("fp")).cast("long").alias("predicted"))


def pr_curve(scored: DataFrame, by: list[str], label: str = "label", score: str = "score",
             n_buckets: int = SCORE_BUCKETS) -> DataFrame:
    """predicted, precision and recall at every distinct score used as cutoff;
    groups with at least one positive only."""
    base = _curve_base(scored, by, label, score, n_buckets).filter(F.col("P") > 0)
    predicted = F.col("tp") + F.col("fp")
    return base.select(*by, F.col(score).alias("threshold"), predicted.cast("long").alias("predicted"),
                       (F.col("tp") / predicted).alias("precision"), (F.col("tp") / F.col("P")).alias("recall"))


def lift_curve(scored: DataFrame, by: list[str], label: str = "label", score: str = "score",
               n_buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Cumulative gains and lift at every distinct score used as cutoff (score >= s);
    groups with at least one positive only.

    predicted_share: share of the group's rows at or above the cutoff;
    captured_share: share of its positives among them (the gain);
    lift: precision at the cutoff over the group's positive rate.
    """
    base = _curve_base(scored, by, label, score, n_buckets).filter(F.col("P") > 0)
    n = (F.col("P") + F.col("N")).cast("double")
    predicted = (F.col("tp") + F.col("fp")).cast("double")
    return base.select(*by, F.col(score).alias("threshold"), (predicted / n).alias("predicted_share"),
                       (F.col("tp") / F.col("P")).alias("captured_share"),
                       ((F.col("tp") / predicted) / (F.col("P") / n)).alias("lift"))


def calibration(scored: DataFrame, by: list[str], label: str = "label", score: str = "score",
                n_bins: int = 10) -> DataFrame:
    """Per group and equal-width score bin: rows, mean predicted score and observed positive rate."""
    b = F.least(F.floor(F.col(score) * F.lit(float(n_bins))), F.lit(n_bins - 1)).cast("int")
    return (scored.withColumn("bin", b).groupBy(*by, "bin")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_score"),
                 F.avg(F.col(label).cast("double")).alias("positive_rate")))


def score_histogram(scored: DataFrame, by: list[str], label: str = "label", score: str = "score",
                    n_bins: int = 10) -> DataFrame:
    """Rows and mean score per group, label and equal-width bin of [0, 1] (1 falls in the last bin)."""
    b = F.least(F.floor(F.col(score) * F.lit(float(n_bins))), F.lit(n_bins - 1)).cast("int")
    return (scored.withColumn("bin", b).groupBy(*by, label, "bin")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_score")))


def roc_auc_binned(scored: DataFrame, by: list[str], label: str = "label", score: str = "score",
                   n_bins: int = 1024) -> DataFrame:
    """Approximate ROC AUC from per-bin counts, for score tables too large to group by
    distinct score. Each group's bins hold about equal shares of its rows, wherever its scores
    lie. Pairs inside one bin count one half, so the error is about ``1 / n_bins`` at most.
    The per-bin table has at most ``n_bins`` rows per group and is the only thing ordered."""
    if not by:
        return roc_auc_binned(scored.withColumn("_all", F.lit(0)), ["_all"], label, score, n_bins).drop("_all")
    step = max(1, math.isqrt(n_bins))
    edges = scored.groupBy(*by).agg(quantiles(score, n_bins).alias("_edges")).withColumn(
        "_coarse", F.filter("_edges", lambda _, i: (i + 1) % step == 0))
    b = edge_bucket(F.col(score), F.col("_edges"), F.col("_coarse"), step)
    bins = scored.join(sized_broadcast(edges), on=by).withColumn("_b", b).groupBy(*by, "_b").agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    term = F.col("pos").cast("double") * (F.coalesce(F.sum("neg").over(w), F.lit(0)).cast("double")
                                          + F.col("neg").cast("double") / 2.0)
    agg = bins.withColumn("_t", term).groupBy(*by).agg(
        F.sum("pos").cast("long").alias("positives"), F.sum("neg").cast("long").alias("negatives"),
        F.sum("_t").alias("_u"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select(*by, "positives", "negatives", auc.alias("roc_auc"))


def score_quantiles(scored: DataFrame, by: list[str], score: str = "score",
                    probs: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    """n and approximate quantiles per group; each is a score whose rank is within
    n / accuracy of the exact one (one sketch per group, merged across partitions)."""
    q = F.percentile_approx(score, list(probs), accuracy)
    names = [f"q{int(round(p * 100))}" for p in probs]
    agg = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*by, "n", *[F.col("_q").getItem(i).alias(nm) for i, nm in enumerate(names)])
