"""Forest jobs (quality and invariants) and streaming jobs (equal to batch, no repeats on resume)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scorekit.operators.metrics import roc_auc
from scorekit.operators.runs import clean_scores
from scorekit.operators.thresholds import threshold_candidates
from scorekit.plans import churn, pages, runs
from scorekit.streaming import jobs as streams


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def trained(spark, sf001):
    split, model = churn.trained_model(spark, sf001)
    return split, model


def test_scores_are_probabilities_and_separate_classes(spark, trained):
    split, model = trained
    from scorekit.operators.models import score_positive
    scored = score_positive(model, split)
    bounds = scored.agg(F.min("score"), F.max("score")).collect()[0]
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    test = scored.filter(F.col("split") == "test")
    assert test.count() >= 100
    assert roc_auc(test, [], label="churn").collect()[0]["roc_auc"] >= 0.75
    # Identical lines (same features) score alike.
    per_key = scored.groupBy("source", "customer_id").agg(F.countDistinct("score").alias("k"))
    assert per_key.filter("k > 1").count() == 0


def test_train_evaluate_reports_both_splits(spark, sf001):
    rows = {r["split"]: r for r in churn.churn_train_evaluate(spark, sf001).collect()}
    sizes = {r["split"]: r["count"] for r in churn.churn_stratified_split(spark, sf001).groupBy("split").count().collect()}
    assert {s: rows[s]["n"] for s in rows} == sizes
    for r in rows.values():
        for m in ("accuracy", "roc_auc", "precision_w", "recall_w", "f1_w"):
            assert 0.0 <= r[m] <= 1.0
    assert rows["test"]["roc_auc"] >= 0.75


def test_cross_validation_covers_training_lines(spark, sf001):
    rows = churn.churn_cross_validated_auc(spark, sf001).collect()
    n_train = churn.churn_stratified_folds(spark, sf001).count()
    assert len(rows) == 3
    for r in rows:
        assert r["n_fit"] + r["n_eval"] == n_train
        assert r["auc"] >= 0.75


def test_threshold_tune_picks_a_candidate(spark, sf0001):
    row = churn.churn_threshold_tune(spark, sf0001, metric=" Accuracy ").collect()[0]
    assert row["metric"] == "accuracy"
    for c in ("threshold", "val_metric", "test_at_default", "test_at_configured", "test_at_tuned"):
        assert 0.0 <= row[c] <= 1.0
    with pytest.raises(ValueError):
        churn.churn_threshold_tune(spark, sf0001, metric="auc")


def test_candidates_cover_the_score_range(spark, sf001):
    clean = clean_scores(spark.read.parquet(f"{sf001}/run_scores.parquet"))[0]
    cands = threshold_candidates(clean, ["run_id", "split"])
    per = cands.groupBy("run_id", "split").agg(F.count(F.lit(1)).alias("n"), F.min("threshold").alias("lo"),
                                                 F.max("threshold").alias("hi"))
    assert per.filter("n > 249 OR lo != 0.0 OR hi != 1.0").count() == 0


def test_page_stream_equals_batch(spark, sf001):
    streams.page_records_stream(spark, sf001)
    assert _same(streams.page_records_stream(spark, sf001), pages.page_records(spark, sf001))


def test_run_metrics_stream_equals_batch(spark, sf001):
    streams.run_metrics_stream(spark, sf001)
    current = streams.run_metrics_stream(spark, sf001)
    batch = runs.run_confusion_counts(spark, sf001).join(runs.run_accuracy(spark, sf001), on=["run_id", "split"])
    assert _same(current, batch.select(*current.columns))


def test_churn_stream_equals_batch_scoring(spark, sf001, trained):
    _, model = trained
    streamed = streams.churn_score_stream(spark, sf001, model=model)
    again = streams.churn_score_stream(spark, sf001, model=model)
    assert again.count() == streamed.count()
    batch = churn.score_customers(churn.valid_lines(spark, sf001), model, churn.CONFIGURED_CUTOFF)
    assert _same(again, batch.select(*again.columns))


def test_grid_search_ranks_settings_and_keeps_one_best(spark, sf0001):
    grid = {"max_depth": [None, 3], "max_features": ["sqrt"], "min_samples_leaf": [20], "min_samples_split": [2, 32], "n_estimators": [5]}
    rows = churn.churn_grid_search(spark, sf0001, grid=grid).collect()
    assert [(r["max_depth"], r["min_samples_split"]) for r in rows] == [(None, 2), (None, 32), (3, 2), (3, 32)]
    assert rows[0]["mean_auc"] == rows[1]["mean_auc"] and rows[2]["mean_auc"] == rows[3]["mean_auc"]
    assert [r["rank"] for r in rows] == [1 + sum(o["mean_auc"] > r["mean_auc"] for o in rows) for r in rows]
    assert [r["best"] for r in rows].count(True) == 1 and next(r for r in rows if r["best"])["rank"] == 1
