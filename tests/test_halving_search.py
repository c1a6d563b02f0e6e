"""Searching forest settings in rounds on growing samples."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from scorekit.operators.splits import nested_samples
from scorekit.plans import churn

GRID = {"max_depth": [1, 8], "max_features": ["sqrt"], "min_samples_leaf": [1, 400], "min_samples_split": [2], "n_estimators": [1, 12]}


def test_samples_grow_and_keep_the_class_shares(spark):
    rows = spark.range(1000).withColumn("label", (F.col("id") % 10 < 3).cast("int"))
    held = [(r.label, r["sample"]) for r in nested_samples(rows, "label", ["id"], [27, 9, 3, 1], seed=5).collect()]
    for index, size in enumerate([38, 112, 334, 1000]):
        classes = Counter(label for label, first in held if first <= index)
        assert sum(classes.values()) == size
        assert abs(classes[1] - 0.3 * size) < 1
    assert nested_samples(rows.limit(0), "label", ["id"], [3, 1], seed=5).count() == 0


def test_winner_is_as_good_as_that_of_the_full_search(spark, sf001):
    rows = churn.churn_halving_search(spark, sf001, grid=GRID, rounds=3).collect()
    full = {tuple(r)[:5]: r["mean_auc"] for r in churn.churn_grid_search(spark, sf001, grid=GRID).collect()}
    assert [tuple(r)[:5] for r in rows] == list(full)
    assert Counter(r["rounds"] for r in rows) == {1: 5, 2: 2, 3: 1}
    sizes = {r["rounds"]: r["n_lines"] for r in rows}
    assert sizes == {1: -(-sizes[3] // 9), 2: -(-sizes[3] // 3), 3: sizes[3]}
    winner, = (r for r in rows if r["best"])
    assert winner["mean_auc"] == max(r["mean_auc"] for r in rows if r["rounds"] == 3)
    assert full[tuple(winner)[:5]] >= max(full.values()) - 0.03
