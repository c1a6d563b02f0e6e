"""Forests whose trees are grown whole: right splits, shared trees, and kept models that score alike."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from scorekit.operators.models import ForestParams, score_positive
from scorekit.operators.trees import UNLIMITED, Features, Growth, best_cuts, count_cells, grow_tree
from scorekit.plans import churn

FEATURES = Features(np.array([0, 1, 2, 2]), np.array([-1, -1, 1, 2]), [np.arange(63.0)] * 2)


def _lines(n=3000):
    rng = np.random.default_rng(7)
    x = np.stack([rng.integers(0, 64, n), rng.integers(0, 64, n), rng.integers(0, 3, n)]).astype(np.uint16)
    label = (rng.random(n) < np.where((x[0] > 30) ^ (x[2] == 1), 0.8, 0.2)).astype(np.uint8)
    return x, label, rng.poisson(1.0, n)


def test_first_split_is_the_best_of_all():
    x, label, weight = _lines()
    tree, _ = grow_tree(x, label, weight, np.array([], int), FEATURES, Growth(4, 5, ((1, 10),)), np.random.default_rng(1))

    def impurity(rows):
        share = np.average(label[rows], weights=weight[rows])
        return weight[rows].sum() * 2 * share * (1 - share)

    right = {(f, c): x[f] > c for f in (0, 1) for c in range(63)} | {(2, 0): x[2] == 1, (3, 0): x[2] == 2}
    worth = {k: impurity(r) + impurity(~r) for k, r in right.items() if min(weight[r].sum(), weight[~r].sum()) >= 5}
    feature, cut = min(worth, key=worth.get)
    assert tree["feature"][0] == feature and tree["threshold"][0] == (cut if feature < 2 else 0.5)
    assert tree["count"].tolist() == [weight.sum(), weight[~right[feature, cut]].sum(), weight[right[feature, cut]].sum()]


def test_cells_are_the_same_for_few_and_many_nodes():
    x, label, weight = _lines()
    drawn = np.flatnonzero(weight)
    cell, weight, label = x[0][drawn].astype(np.int64), weight[drawn].astype(float), label[drawn]
    for few, many in zip(count_cells(cell, weight, weight * label, 64), count_cells(cell, weight, weight * label, 10 ** 6)):
        assert few.tolist() == many.tolist()
    assert best_cuts(*count_cells(cell, weight, weight * label, 64), leaf=10 ** 6)[0].tolist() == [-1]


def test_a_tree_cut_off_is_the_tree_grown_with_that_limit():
    x, label, weight = _lines()
    held = np.arange(0, 3000, 3)
    weight[held] = 0
    stops = ((UNLIMITED, 2), (3, 2), (UNLIMITED, 200), (3, 200))
    _, together = grow_tree(x, label, weight, held, FEATURES, Growth(4, 1, stops), np.random.default_rng(1))
    for stop, shared in zip(stops, together):
        _, alone = grow_tree(x, label, weight, held, FEATURES, Growth(4, 1, (stop,)), np.random.default_rng(1))
        assert np.allclose(shared, alone[0])


def test_kept_deep_forest_scores_as_while_it_grew(spark, sf0001, tmp_path):
    split = churn.split_lines(spark, sf0001).checkpoint()
    write, scored = churn.fit_deep(split, F.col("split") == "test", ForestParams(n_estimators=12, max_depth=None))
    write(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    assert model.stages[1].getNumTrees == 12 and abs(model.stages[1].featureImportances.toArray().sum() - 1) < 1e-9
    again = score_positive(model, split.where("split = 'test'"))
    assert np.allclose(*[sorted(r["score"] for r in df.collect()) for df in (scored, again)])


def test_all_settings_of_the_grid_share_their_trees(spark, sf0001, monkeypatch):
    """The whole grid needs no forest of its own for each setting and fold."""
    monkeypatch.setattr(churn, "forest", None)
    folds = churn.fold_lines(spark, sf0001).checkpoint()
    aucs = churn.fold_aucs(folds, churn.grid_params())
    assert len(aucs) == 48 and all(len(fold) == 3 and 0.5 < min(fold) <= max(fold) <= 1 for fold in aucs)
