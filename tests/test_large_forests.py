"""Forests that grow from counts: right splits, whole trees, and training that needs no pass of MLlib."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from scorekit.operators import models
from scorekit.operators.large_forests import DRAWS, ONE, GrowingTree, Layout, as_indicators, best_splits, count_draws
from scorekit.operators.metrics import roc_auc
from scorekit.operators.trees import Features
from scorekit.plans import churn

#: Two numbers, and a column of 70 categories, more than a byte's bins.
FEATURES = Features(np.array([0, 1, *[2] * 70]), np.array([-1, -1, *range(1, 71)]), [np.arange(63.0)] * 2)


def _lines(n=4000):
    rng = np.random.default_rng(7)
    x = np.stack([rng.integers(0, 64, n), rng.integers(0, 64, n), rng.integers(0, 71, n)]).astype(np.uint16)
    label = (rng.random(n) < np.where((x[0] > 30) ^ (x[2] > 65), 0.8, 0.2)).astype(np.uint8)
    return x, label, rng.poisson(1.0, n).astype(np.uint8)


def test_each_node_takes_the_best_of_the_tried_splits():
    x, label, weight = _lines()
    layout, tree = Layout.of(FEATURES), GrowingTree()
    packed, reached = layout.pack(x, FEATURES), [np.ones(len(label), bool)]
    for tried in ([0, 1, 5, 68], [1, 70, 71, 2], [71, 0, 66, 1]):
        tried = np.array([tried] * len(tree.open))
        columns = layout.columns(tried)
        both = count_draws(packed, 1 + ONE * label, weight, layout, tree.steps, tried)
        place = (columns[:, None] == layout.column[tried][:, :, None]).argmax(axis=2).T
        ones = np.floor(both / ONE)
        total, ones = (as_indicators(s[place, np.arange(len(tried))], layout.code[tried].T) for s in (both - ones * ONE, ones))
        best = best_splits(total, ones, tried, leaf=5)
        after = []
        for node, lines in enumerate(reached):
            assert (best["count"][node], best["ones"][node]) == (weight[lines].sum(), (weight * label)[lines].sum())

            def impurity(rows):
                share = np.average(label[rows], weights=weight[rows])
                return weight[rows].sum() * 2 * share * (1 - share)

            right = {(f, c): x[f] > c for f in tried[node] if f < 2 for c in range(63)} | {(f, 0): x[2] == f - 1 for f in tried[node] if f > 1}
            worth = {k: impurity(lines & r) + impurity(lines & ~r) for k, r in right.items()
                     if min(weight[lines & r].sum(), weight[lines & ~r].sum()) >= 5}
            chosen = right[best["feature"][node], best["cut"][node]]
            assert impurity(lines & chosen) + impurity(lines & ~chosen) == pytest.approx(min(worth.values()))
            after += [lines & ~chosen, lines & chosen]
        tree.split(best, FEATURES, leaf=5)
        reached = [after[i] for i in tree.open]
    assert [len(level["left"]) for level in tree.levels[:2]] == [1, 2]


def test_lines_are_drawn_once_on_average():
    assert DRAWS.mean() == pytest.approx(1, abs=1e-3) and DRAWS.var() == pytest.approx(1, abs=1e-2)


def test_many_training_lines_need_no_pass_of_mllib(spark, sf001, monkeypatch):
    """The trained pipeline is an MLlib one all the same, and scores as well."""
    monkeypatch.setattr(models, "MLLIB_LINES", 1000)
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    split, model = churn.trained_model(spark, sf001)
    assert model.stages[1].getNumTrees == 100 and max(tree.depth for tree in model.stages[1].trees) == 10
    test = models.score_positive(model, split.where("split = 'test'"))
    assert roc_auc(test, [], label="churn").first()["roc_auc"] >= 0.8
