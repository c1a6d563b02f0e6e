"""Metric, threshold and feature operators on small hand-checked tables, plus
brute-force properties on random ones."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from scorekit.operators.features import fit_medians, fit_modes, fit_scaling, fit_vocabulary
from scorekit.operators.metrics import classification_report, confusion_counts, roc_auc, with_metrics
from scorekit.operators.models import apply_cutoff
from scorekit.operators.splits import quota_counts
from scorekit.operators.thresholds import best_threshold, threshold_candidates, threshold_sweep

EIGHT = [(0, 0.1), (0, 0.2), (1, 0.3), (0, 0.4), (1, 0.5), (0, 0.5), (1, 0.8), (1, 0.9)]


@pytest.fixture()
def eight(spark):
    return spark.createDataFrame([("g", y, s) for y, s in EIGHT], "g string, label int, score double")


def _counts_at(df, cutoff):
    pred = df.withColumn("prediction", apply_cutoff(F.col("score"), F.lit(cutoff)))
    return with_metrics(confusion_counts(pred, ["g"])).collect()[0]


def test_auc_counts_ties_half(eight):
    row = roc_auc(eight, ["g"]).collect()[0]
    assert (row["positives"], row["negatives"]) == (4, 4)
    assert row["roc_auc"] == pytest.approx(0.84375)


def test_counts_at_half_and_configured_cutoff(eight):
    r = _counts_at(eight, 0.5)
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (3, 1, 1, 3)
    assert r["accuracy"] == r["balanced_accuracy"] == r["f1"] == pytest.approx(0.75)
    r = _counts_at(eight, 0.146465)
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (4, 3, 0, 1)
    assert r["accuracy"] == pytest.approx(0.625)
    assert r["f1"] == pytest.approx(0.727273, abs=1e-6)


def test_candidates_and_best_cutoff(eight):
    cands = threshold_candidates(eight, ["g"])
    assert cands.count() == 249
    sweep = threshold_sweep(eight, ["g"])
    for metric, value in (("f1", 0.8), ("accuracy", 0.75), ("balanced_accuracy", 0.75)):
        best = best_threshold(sweep, ["g"], metric).collect()[0]
        assert best["threshold"] == pytest.approx(0.202020, abs=1e-6)
        assert best["value"] == pytest.approx(value)


def test_metric_name_is_normalised_and_checked(eight):
    sweep = threshold_sweep(eight, ["g"])
    assert best_threshold(sweep, ["g"], "  F1 ").collect()[0]["metric"] == "f1"
    with pytest.raises(ValueError):
        best_threshold(sweep, ["g"], "precision")


def test_one_class_auc_is_null_and_f1_without_positives_is_zero(spark):
    df = spark.createDataFrame([("g", 0, 0.2), ("g", 0, 0.7)], "g string, label int, score double")
    assert roc_auc(df, ["g"]).collect()[0]["roc_auc"] is None
    assert _counts_at(df, 0.9)["f1"] == 0.0


def test_nan_and_null_scores_predict_nothing(spark):
    df = spark.createDataFrame([(1, float("nan")), (1, None), (0, 0.9)], "label int, score double")
    preds = [r[0] for r in df.select(apply_cutoff(F.col("score"), F.lit(0.5))).collect()]
    assert preds == [None, None, 1]


def test_report_weighted_recall_equals_accuracy(eight):
    pred = eight.withColumn("prediction", apply_cutoff(F.col("score"), F.lit(0.146465)))
    rows = {r["row_label"]: r for r in classification_report(confusion_counts(pred, ["g"]), ["g"]).collect()}
    assert set(rows) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert rows["weighted avg"]["recall"] == pytest.approx(rows["accuracy"]["f1"])
    assert rows["accuracy"]["precision"] is None


def _pairwise_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auc_equals_pairwise_definition(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(300)] + [(0, 1.0), (1, 0.0)]
    df = spark.createDataFrame([("g", y, s) for y, s in pairs], "g string, label int, score double")
    assert roc_auc(df, ["g"], n_buckets=7).collect()[0]["roc_auc"] == pytest.approx(_pairwise_auc(pairs))


@pytest.mark.parametrize("seed", [4, 5])
def test_sweep_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(200)]
    df = spark.createDataFrame([("g", y, s) for y, s in pairs], "g string, label int, score double")
    for r in threshold_sweep(df, ["g"]).collect():
        t = r["threshold"]
        tp = sum(1 for y, s in pairs if y == 1 and s >= t)
        fp = sum(1 for y, s in pairs if y == 0 and s >= t)
        assert (r["tp"], r["fp"]) == (tp, fp)
        assert r["tp"] + r["fn"] == sum(y for y, _ in pairs)


def test_quota_rule():
    assert quota_counts({0: 75, 1: 73}, 0.2) == {0: (60, 15), 1: (58, 15)}
    assert quota_counts({0: 817, 1: 668}, 0.2) == {0: (654, 163), 1: (534, 134)}
    with pytest.raises(ValueError):
        quota_counts({0: 10, 1: 1}, 0.2)


def test_feature_fits(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "b"), (3.0, "a"), (4.0, "a"), (None, "c"), (None, None)],
                               "x double, c string")
    med = fit_medians(df, ["x"]).collect()[0]
    assert (med["n_present"], med["median"]) == (4, 2.5)
    scale = fit_scaling(df.filter(F.col("x").isNotNull()), {"x": 2.5}).collect()[0]
    assert (scale["mean"], scale["scale"]) == (pytest.approx(2.5), pytest.approx(1.118034, abs=1e-6))
    const = spark.createDataFrame([(7.0,), (7.0,), (7.0,)], "x double")
    assert fit_scaling(const, {"x": 7.0}).collect()[0]["scale"] == 1.0
    mode = fit_modes(df, ["c"]).collect()[0]
    assert (mode["mode"], mode["n"]) == ("a", 2)
    vocab = {r["category"]: (r["position"], r["slot"]) for r in fit_vocabulary(df, ["c"]).collect()}
    assert vocab == {"a": (0, None), "b": (1, 0), "c": (2, 1), "nan": (3, 2)}


def test_empty_numeric_column_is_dropped(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "x double, y double")
    assert [r["column_name"] for r in fit_medians(df, ["x", "y"]).collect()] == ["y"]
