"""Training-run bookkeeping: clean logged scores, per-run cutoffs, the run journal
and run-over-run effects.

The run log holds one line per run (tens to thousands of rows, one per training
run), so it is broadcast to the score table; the score table is the large side
and is only scanned and aggregated.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType

from scorekit.operators.joins import sized_broadcast
from scorekit.operators.metrics import (SCORE_BUCKETS, accuracy_expr, classification_report, confusion_from_counts,
                                        roc_auc_from_counts, score_counts)
from scorekit.operators.models import apply_cutoff
from scorekit.operators.ranking import below_sums, quantile_bucket

DEFAULT_CUTOFF = 0.146465
GROUP = ["run_id", "split"]
# Whole strings and other text up to a number ($1), then the number ($2), each match going on
# where the last one ended, so digits inside strings are never taken for numbers.
UNQUOTED_NUMBER = r'\G((?:"(?:[^"\\]|\\.)*+"|[^"0-9\-]++)*+)(-?[0-9][0-9.eE+\-]*)'


def clean_scores(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: exact repeats dropped, split trimmed and lower-cased,
    rows whose score is null or NaN set aside."""
    distinct = scores.distinct()
    usable = F.col("score").isNotNull() & ~F.isnan("score")
    clean = (distinct.filter(usable)
             .withColumn("split", F.lower(F.trim(F.col("split"))))
             .select("run_id", "split", "customer_id", "label", "score", "scored_at"))
    quarantine = distinct.filter(~usable | F.col("score").isNull())
    return clean, quarantine


def run_cutoffs(run_log: DataFrame) -> DataFrame:
    """run_id and the run's decision cutoff (logged threshold, else the default)."""
    return (run_log.select("run_id", "threshold").distinct()
            .select("run_id", F.coalesce(F.col("threshold"), F.lit(DEFAULT_CUTOFF)).alias("threshold")))


def apply_run_cutoffs(clean: DataFrame, run_log: DataFrame) -> DataFrame:
    """Clean rows with their run's cutoff and the 0/1 prediction (score >= cutoff)."""
    cut = F.broadcast(run_cutoffs(run_log))
    return (clean.join(cut, on="run_id", how="inner")
            .withColumn("prediction", apply_cutoff(F.col("score"), F.col("threshold")))
            .select("run_id", "split", "customer_id", "label", "score", "threshold", "prediction"))


def parse_params(params_json: Column) -> Column:
    """A JSON object of parameters as a string map: numbers as written, strings
    unquoted, JSON null as null.

    The JSON reader would rewrite numbers (``1e-3`` as ``0.001``), so they are put in quotes
    first. Objects that hold arrays or other objects are read as they are.
    """
    quoted = F.regexp_replace(params_json, UNQUOTED_NUMBER, '$1"$2"')
    flat = ~params_json.rlike(r"^\s*\{[\s\S]*[\[{]")
    return F.from_json(F.when(flat, quoted).otherwise(params_json), MapType(StringType(), StringType()))


def with_previous_run(run_log: DataFrame) -> DataFrame:
    """Each run that has one before it in its experiment, with that run's number and id."""
    order = Window.partitionBy("experiment").orderBy("run")
    return (run_log.select("experiment", "run", "run_id").distinct()
            .withColumn("previous_run", F.lag("run").over(order)).withColumn("previous_id", F.lag("run_id").over(order))
            .filter(F.col("previous_id").isNotNull()))


def prediction_changes(predictions: DataFrame, run_log: DataFrame) -> DataFrame:
    """Per run with a previous one in its experiment: test customers in both, those whose
    prediction was put right or spoiled, and the two-sided sign-test probability of so uneven a change."""
    pairs = with_previous_run(run_log)
    test = predictions.filter("split = 'test'").select("run_id", "customer_id", (F.col("prediction") == F.col("label")).alias("right"))
    now = test.join(F.broadcast(pairs.select("run_id", "previous_id")), on="run_id")  # the log has one line per run
    before = test.select(F.col("run_id").alias("previous_id"), "customer_id", F.col("right").alias("was_right"))
    changes = now.join(before, on=["previous_id", "customer_id"]).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("right") & ~F.col("was_right")).alias("fixed"),
        F.count_if(~F.col("right") & F.col("was_right")).alias("broken"))
    counts = pairs.join(changes, on="run_id", how="left").na.fill(0, ["n", "fixed", "broken"])
    return counts.select("experiment", "run", "previous_run", "n", "fixed", "broken",
                         _sign_test("fixed", "broken").alias("p_value"))


@F.pandas_udf(DoubleType())
def _sign_test(fixed: pd.Series, broken: pd.Series) -> pd.Series:
    """min(1, 2 P(X <= min)) for X binomial with fixed + broken trials of chance 1/2.

    Terms are added from the largest down until they no longer count.
    """
    def probability(a: int, b: int) -> float:
        n, k = a + b, min(a, b)
        if a == b:
            return 1.0
        term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) - n * math.log(2))
        total = 0.0
        while k >= 0 and term > total * 1e-17:
            total += term
            term *= k / (n - k + 1)
            k -= 1
        return min(1.0, 2 * total)

    return pd.Series([probability(int(a), int(b)) for a, b in zip(fixed, broken)], dtype="float64")


def auc_changes(clean: DataFrame, run_log: DataFrame) -> DataFrame:
    """Per run with a previous one in its experiment: both test AUCs on the customers that both
    scored, and the probability of so large a difference by chance (DeLong's paired test).

    A customer's rank value is the share of the other class that the score puts on the right
    side of it, ties counting half. The test needs only its change per customer. Rank values
    are looked up by score in a table of counts, so no two customers are ever compared.
    """
    pairs = with_previous_run(run_log)
    test = clean.filter("split = 'test'").select("run_id", "customer_id", "label", "score")
    now = test.join(F.broadcast(pairs.select("run_id", "previous_id")), on="run_id")  # the log has one line per run
    before = test.select(F.col("run_id").alias("previous_id"), "customer_id", "label", F.col("score").alias("was"))
    both = now.join(before, on=["previous_id", "customer_id", "label"]).select("run_id", "label", "score", "was").checkpoint()

    side = F.explode(F.array(F.struct(F.lit("now").alias("side"), F.col("score").alias("value")),
                             F.struct(F.lit("before").alias("side"), F.col("was").alias("value"))))
    by = ["run_id", "side"]
    counts = score_counts(both.select("run_id", "label", side.alias("s")).select("run_id", "label", "s.*"), by, score="value")
    below = below_sums(counts, by, "value", ["pos", "neg"], quantile_bucket(counts, "value", SCORE_BUCKETS))
    sizes = both.groupBy("run_id").agg(F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") == 0).alias("negatives"))
    # Twice the number of customers of the other class on the right side, so that ties stay whole numbers.
    ranks = below.join(F.broadcast(sizes), on="run_id").select(
        *by, "value", (2 * F.col("neg_below") + F.col("neg")).alias("of_positive"),
        (2 * (F.col("positives") - F.col("pos_below")) - F.col("pos")).alias("of_negative")).checkpoint()

    def side_ranks(name: str, score: str, out: str) -> DataFrame:
        return sized_broadcast(ranks.filter(F.col("side") == name).select(
            "run_id", F.col("value").alias(score), F.col("of_positive").alias(f"{out}_p"), F.col("of_negative").alias(f"{out}_n")))

    ranked = (both.join(side_ranks("now", "score", "now"), on=["run_id", "score"])
              .join(side_ranks("before", "was", "was"), on=["run_id", "was"]).join(F.broadcast(sizes), on="run_id"))
    positive, negative = F.col("label") == 1, F.col("label") == 0

    def wins(column: str) -> Column:
        return F.sum(F.when(positive, F.col(column)).otherwise(0).cast("decimal(38,0)"))

    p, n = (F.nullif(F.col(c).cast("double"), F.lit(0.0)) for c in ("positives", "negatives"))
    changes = ranked.groupBy("run_id", "positives", "negatives").agg(
        wins("now_p").alias("wins"), wins("was_p").alias("wins_before"),
        F.var_samp(F.when(positive, (F.col("now_p") - F.col("was_p")) / (2 * n))).alias("var_p"),
        F.var_samp(F.when(negative, (F.col("now_n") - F.col("was_n")) / (2 * p))).alias("var_n"))
    variance = F.col("var_p") / p + F.col("var_n") / n
    p_value = (F.when((F.col("positives") < 2) | (F.col("negatives") < 2), F.lit(None).cast("double"))
               .when(F.col("wins") == F.col("wins_before"), 1.0).when(F.col("variance") == 0, 0.0)
               .otherwise(F.round(_two_sided(F.abs(F.col("auc") - F.col("previous_auc")), F.col("variance")), 6)))
    changes = (changes.withColumn("variance", variance).withColumn("auc", F.col("wins").cast("double") / (2 * p * n))
               .withColumn("previous_auc", F.col("wins_before").cast("double") / (2 * p * n)))
    return (pairs.join(changes.withColumn("p_value", p_value), on="run_id", how="left").na.fill(0, ["positives", "negatives"])
            .select("experiment", "run", "previous_run", "positives", "negatives", "previous_auc", "auc", "p_value"))


@F.pandas_udf(DoubleType())
def _two_sided(difference: pd.Series, variance: pd.Series) -> pd.Series:
    """Probability that a normal variable of this variance is at least so far from 0."""
    return pd.Series([math.erfc(d / math.sqrt(2 * v)) if v and v > 0 else None for d, v in zip(difference, variance)], dtype="float64")


def journal_rows(clean: DataFrame, run_log: DataFrame) -> DataFrame:
    """One row per run: parameters, notes and train/test accuracy, AUC and weighted P/R/F1.

    The train side is split 'train', or 'fit' for runs that have no 'train' rows.
    """
    runs = run_log.distinct()
    # One pass over the scores: everything below reads the small per-score table.
    per_score = score_counts(clean, GROUP).join(F.broadcast(run_cutoffs(runs)), on="run_id", how="inner")
    counts = confusion_from_counts(per_score, GROUP, F.col("threshold")).checkpoint()
    report = (classification_report(counts, GROUP).filter(F.col("row_label") == "weighted avg")
              .select(*GROUP, F.col("precision").alias("precision_w"), F.col("recall").alias("recall_w"),
                      F.col("f1").alias("f1_w")))
    auc = roc_auc_from_counts(per_score.drop("threshold"), GROUP).select(*GROUP, "roc_auc")
    per_split = (counts.select(*GROUP, accuracy_expr().alias("accuracy"))
                 .join(auc, on=GROUP, how="left").join(report, on=GROUP, how="left"))
    has_train = per_split.groupBy("run_id").agg(F.max(F.col("split") == "train").alias("_has_train"))
    side = (per_split.join(has_train, on="run_id")
            .withColumn("_side", F.when(F.col("split") == "test", F.lit("test"))
                        .when(F.col("split") == "train", F.lit("train"))
                        .when((F.col("split") == "fit") & ~F.col("_has_train"), F.lit("train")))
            .filter(F.col("_side").isNotNull()))
    metrics = ["accuracy", "roc_auc", "precision_w", "recall_w", "f1_w"]
    wide = side.groupBy("run_id").agg(*[
        F.first(F.when(F.col("_side") == s, F.col(m)), ignorenulls=True).alias(f"{s}_{m}")
        for s in ("train", "test") for m in metrics])
    base = runs.select(
        "run_id", "experiment", "run", F.col("started_at").alias("ts"),
        F.coalesce(F.col("threshold"), F.lit(DEFAULT_CUTOFF)).alias("threshold"),
        parse_params(F.col("params_json")).alias("params"),
        F.trim(F.col("action")).alias("action"), "intent", "recommendation")
    return base.join(wide, on="run_id", how="left").select(
        *base.columns, *[f"{s}_{m}" for s in ("train", "test") for m in metrics])


def _direction(cur, prev, places: int):
    c, p = F.round(cur, places), F.round(prev, places)
    return (F.when(c.isNull() | p.isNull(), F.lit(None).cast("string"))
            .when(c > p, F.lit("up")).when(c < p, F.lit("down")).otherwise(F.lit("flat")))


def run_effects(journal: DataFrame) -> DataFrame:
    """Up, down or flat against the experiment's previous run, plus train-test gaps.

    The journal has one row per run, so the window per experiment is small.
    """
    w = Window.partitionBy("experiment").orderBy("run")
    first = F.row_number().over(w) == 1

    def effect(col: str, places: int):
        return F.when(first, F.lit("baseline")).otherwise(
            _direction(F.col(col), F.lag(col).over(w), places))

    return journal.select(
        "experiment", "run",
        effect("test_accuracy", 6).alias("acc_effect"),
        effect("test_roc_auc", 6).alias("auc_effect"),
        effect("test_f1_w", 2).alias("f1_effect"),
        (F.col("train_accuracy") - F.col("test_accuracy")).alias("acc_gap"),
        (F.col("train_roc_auc") - F.col("test_roc_auc")).alias("auc_gap"))


def best_runs(journal: DataFrame) -> DataFrame:
    """Per experiment: number of runs and the run with the highest test AUC (lower run on ties)."""
    best = F.min_by(F.struct("run_id", "run", "test_roc_auc"),
                    F.struct(-F.col("test_roc_auc"), F.col("run")))
    scored = journal.filter(F.col("test_roc_auc").isNotNull())
    counts = journal.groupBy("experiment").agg(F.count(F.lit(1)).alias("runs"))
    picks = scored.groupBy("experiment").agg(best.alias("_b"))
    return (counts.join(picks, on="experiment", how="left")
            .select("experiment", F.col("runs").cast("long"), F.col("_b.run_id").alias("run_id"),
                    F.col("_b.run").alias("run"), F.col("_b.test_roc_auc").alias("test_roc_auc")))
