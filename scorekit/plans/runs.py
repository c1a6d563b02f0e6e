"""Run-evaluation jobs over the logged scores of training runs.

Each function takes a SparkSession and the folder holding ``run_scores`` and
``run_log`` and returns the job's result as a DataFrame. Jobs that must leave a
table behind (clean scores, the journal) write it under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.io import files_digest, merge_rows, read_latest, read_table, scoped, table_path, write_and_reload, write_version
from scorekit.operators.metrics import (accuracy_expr, balanced_accuracy_expr, calibration,
                                        classification_report, confusion_counts, f1_expr, lift_curve,
                                        normalise_metric, pr_curve,
                                        roc_auc, roc_auc_binned, roc_curve, score_histogram,
                                        score_quantiles)
from scorekit.operators.runs import (GROUP, apply_run_cutoffs, auc_changes, best_runs, clean_scores,
                                     journal_rows, prediction_changes, run_cutoffs, run_effects)
from scorekit.operators.thresholds import (best_threshold, threshold_candidates,
                                           threshold_sweep)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean score table of the input's current files; written first if there is none yet."""
    table = _clean_table(spark, data_dir)
    clean = read_latest(spark, table)
    return run_scores_clean(spark, data_dir) if clean is None else clean


def _clean_table(spark: SparkSession, data_dir: str) -> str:
    return f"run_scores_clean-{files_digest(spark, table_path(data_dir, 'run_scores'))}"


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_run_cutoffs(_clean(spark, data_dir), read_table(spark, data_dir, "run_log"))


def run_scores_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean score table and its quarantine; return the clean rows."""
    clean, quarantine = clean_scores(read_table(spark, data_dir, "run_scores"))
    write_version(quarantine, "run_scores_quarantine")
    return write_and_reload(clean, _clean_table(spark, data_dir))


def run_apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir)


def run_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_counts(_predictions(spark, data_dir), GROUP)


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_confusion_counts(spark, data_dir).select(*GROUP, accuracy_expr().alias("accuracy"))


def run_f1_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_confusion_counts(spark, data_dir).select(*GROUP, f1_expr().alias("f1"))


def run_balanced_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_confusion_counts(spark, data_dir).select(
        *GROUP, balanced_accuracy_expr().alias("balanced_accuracy"))


def run_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_report(run_confusion_counts(spark, data_dir), GROUP)


def run_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc(_clean(spark, data_dir), GROUP)


def run_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_curve(_clean(spark, data_dir), GROUP)


def run_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr_curve(_clean(spark, data_dir), GROUP)


def run_lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative gains and lift per run and split, to size retention campaigns by score cutoff."""
    return lift_curve(_clean(spark, data_dir), GROUP)


def run_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted score against observed churn rate per tenth of the score range."""
    return calibration(_clean(spark, data_dir), GROUP)


def run_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_histogram(_clean(spark, data_dir), GROUP)


def run_auc_binned_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc_binned(_clean(spark, data_dir), GROUP)


def run_score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_quantiles(_clean(spark, data_dir), GROUP)


def run_threshold_candidates(spark: SparkSession, data_dir: str, n_grid: int = 199) -> DataFrame:
    return threshold_candidates(_clean(spark, data_dir), GROUP, n_grid=n_grid)


def run_threshold_sweep(spark: SparkSession, data_dir: str, n_grid: int = 199) -> DataFrame:
    return threshold_sweep(_clean(spark, data_dir), GROUP, n_grid=n_grid).select(
        *GROUP, "threshold", "tp", "fp", "fn", "tn", "accuracy", "balanced_accuracy", "f1")


def run_best_threshold(spark: SparkSession, data_dir: str, metric: str = "f1") -> DataFrame:
    metric = normalise_metric(metric)
    return best_threshold(threshold_sweep(_clean(spark, data_dir), GROUP), GROUP, metric)


def run_compare_thresholds(spark: SparkSession, data_dir: str, metric: str = "f1") -> DataFrame:
    """Tune on each run's 'val' rows; report the test metric at 0.5, the run's cutoff and the tuned one."""
    from scorekit.operators.metrics import METRIC_EXPRS
    metric = normalise_metric(metric)
    clean = _clean(spark, data_dir)
    runs = clean.filter(F.col("split").isin("val", "test")).groupBy("run_id").agg(
        F.count_if(F.col("split") == "val").alias("_v"), F.count_if(F.col("split") == "test").alias("_t"))
    eligible = runs.filter((F.col("_v") > 0) & (F.col("_t") > 0)).select("run_id")
    val = clean.filter(F.col("split") == "val").join(eligible, on="run_id", how="left_semi")
    tuned = best_threshold(threshold_sweep(val, ["run_id"]), ["run_id"], metric).select(
        "run_id", F.col("threshold").alias("tuned_threshold"), F.col("value").alias("val_value"))
    cutoffs = (tuned.join(F.broadcast(run_cutoffs(read_table(spark, data_dir, "run_log"))), on="run_id", how="inner")
               .withColumnRenamed("threshold", "configured_threshold"))
    test = clean.filter(F.col("split") == "test").join(cutoffs, on="run_id", how="inner")
    y = F.col("label")
    aggs = []
    for name, cut in (("default", F.lit(0.5)), ("configured", F.col("configured_threshold")),
                      ("tuned", F.col("tuned_threshold"))):
        p = F.col("score") >= cut
        aggs += [F.count_if((y == 1) & p).alias(f"tp_{name}"), F.count_if((y == 0) & p).alias(f"fp_{name}"),
                 F.count_if((y == 1) & ~p).alias(f"fn_{name}"), F.count_if((y == 0) & ~p).alias(f"tn_{name}")]
    counts = test.groupBy("run_id", "tuned_threshold", "val_value", "configured_threshold").agg(*aggs)
    out = counts
    for name in ("default", "configured", "tuned"):
        out = out.withColumns({c: F.col(f"{c}_{name}") for c in ("tp", "fp", "fn", "tn")})
        out = out.withColumn(f"test_at_{name}", METRIC_EXPRS[metric]())
    return out.select("run_id", F.lit(metric).alias("metric"), "tuned_threshold", "val_value",
                      "configured_threshold", "test_at_default", "test_at_configured", "test_at_tuned")


JOURNAL_TABLE = "run_journal"
JOURNAL_KEY = ["experiment", "run"]


def upsert_journal(rows: DataFrame, table: str = JOURNAL_TABLE) -> DataFrame:
    """Merge journal rows into the journal table keyed by (experiment, run): a re-run
    replaces its row and never adds a second. Returns the whole journal."""
    return merge_rows(rows, table, JOURNAL_KEY, parts=1)


def run_journal_record(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = journal_rows(_clean(spark, data_dir), read_table(spark, data_dir, "run_log"))
    return upsert_journal(rows, scoped(spark, JOURNAL_TABLE, data_dir)).select(*rows.columns)


def run_effects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    journal = journal_rows(_clean(spark, data_dir), read_table(spark, data_dir, "run_log"))
    return run_effects(journal)


def run_prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test customers whose prediction each run corrected or spoiled against the run before it."""
    return prediction_changes(_predictions(spark, data_dir), read_table(spark, data_dir, "run_log"))


def run_auc_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each run's test AUC differs from the run before it by more than chance."""
    return auc_changes(_clean(spark, data_dir), read_table(spark, data_dir, "run_log"))


def experiment_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    journal = journal_rows(_clean(spark, data_dir), read_table(spark, data_dir, "run_log"))
    return best_runs(journal)
