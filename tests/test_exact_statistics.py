"""Medians, score buckets and parameters whose values must come out exactly."""

from __future__ import annotations

import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from scorekit.operators.features import fit_medians
from scorekit.operators.metrics import balanced_accuracy_expr, roc_auc, roc_auc_binned
from scorekit.operators.ranking import quantile_bucket
from scorekit.operators.runs import auc_changes, parse_params, prediction_changes


@pytest.mark.parametrize("n", [1, 2, 5001, 20000])
def test_medians_are_exact(spark, n):
    rng = random.Random(n)
    columns = {
        "spread": [rng.gauss(0, 1) for _ in range(n)],
        "tied": [float(rng.choice([1, 1, 1, 2, 9])) for _ in range(n)],
        "halves": [float(i < n / 2) for i in range(n)],
        "gaps": [rng.random() if i % 3 == 0 else None for i in range(n)],
        "empty": [None] * n,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    got = {r["column_name"]: (r["n_present"], r["median"]) for r in fit_medians(df, list(columns)).collect()}
    present = {c: [v for v in values if v is not None] for c, values in columns.items()}
    assert got == {c: (len(v), statistics.median(v)) for c, v in present.items() if v}


def test_squeezed_scores_keep_their_order_and_spread(spark):
    rng = random.Random(5)
    rows = [("low", int(rng.random() < 0.4), rng.random() * 2e-5) for _ in range(3000)]
    rows = [(g, y, s + y * 1e-5) for g, y, s in rows] + [("tied", i % 2, 0.25) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    exact = {r["g"]: r["roc_auc"] for r in roc_auc(df, ["g"]).collect()}
    binned = {r["g"]: r["roc_auc"] for r in roc_auc_binned(df, ["g"]).collect()}
    assert exact["tied"] == binned["tied"] == 0.5
    assert exact["low"] > 0.6 and binned["low"] == pytest.approx(exact["low"], rel=0.02)
    sizes = df.filter("g = 'low'").groupBy(quantile_bucket(df, "score", 64).alias("b")).count()
    assert sizes.count() > 50 and sizes.agg(F.max("count")).first()[0] < 150


def test_balanced_accuracy_of_billions_of_rows(spark):
    counts = spark.createDataFrame([(6_000_000_000, 2_000_000_000, 2_000_000_000, 6_000_000_000)],
                                   "tp long, fp long, fn long, tn long")
    assert counts.select(balanced_accuracy_expr()).first()[0] == 0.75


@pytest.mark.parametrize("text, params", [
    ('{"rate": 1e-3, "share": 0.50, "depth": null, "note": "from 5, to \\"7\\": 8", "on": true}',
     {"rate": "1e-3", "share": "0.50", "depth": None, "note": 'from 5, to "7": 8', "on": "true"}),
    ('{"levels": [1, 2]}', {"levels": "[1,2]"}), ("{}", {}), (None, None),
])
def test_run_parameters_stay_as_written(spark, text, params):
    df = spark.createDataFrame([(text,)], "p string")
    assert df.select(parse_params(F.col("p"))).first()[0] == params


def test_prediction_changes_between_runs(spark):
    log = spark.createDataFrame([("e", 1, 10), ("e", 3, 30), ("e", 3, 30), ("e", 4, 40), ("other", 1, 50)],
                                "experiment string, run int, run_id long")
    # Run 1 is right about customers 0 and 1 only; run 3 is right about all but customer 0.
    rows = [(10, "test", c, 1, int(c < 2)) for c in range(8)] + [(30, "test", c, 1, int(c > 0)) for c in range(8)]
    rows += [(30, "train", 99, 1, 1), (40, "test", 1000, 0, 0)]
    predictions = spark.createDataFrame(rows, "run_id long, split string, customer_id long, label int, prediction int")
    got = {r["run"]: tuple(r)[2:] for r in prediction_changes(predictions, log).collect()}
    assert got[3][:4] == (1, 8, 6, 1) and got[3][4] == pytest.approx(2 * (1 + 7) / 2 ** 7)
    assert got[4] == (3, 0, 0, 0, 1.0) and len(got) == 2


def _pairwise_auc_test(rows: list[tuple]) -> tuple:
    """DeLong's paired test by comparing all positives with all negatives; rows are (label, before, now)."""
    positives, negatives = [r for r in rows if r[0] == 1], [r for r in rows if r[0] == 0]
    if not positives or not negatives:
        return len(positives), len(negatives), None, None, None

    def wins(p, n, side):
        return Fraction(1 + (p[side] > n[side]) - (p[side] < n[side]), 2)
    of_p = [[sum(wins(p, n, side) for n in negatives) / len(negatives) for p in positives] for side in (1, 2)]
    of_n = [[sum(wins(p, n, side) for p in positives) / len(positives) for n in negatives] for side in (1, 2)]
    before, now = (sum(side) / len(side) for side in of_p)
    if len(positives) < 2 or len(negatives) < 2:
        return len(positives), len(negatives), float(before), float(now), None
    v = sum(statistics.variance([b - a for a, b in zip(*side)]) / len(side[0]) for side in (of_p, of_n))
    p = 1.0 if before == now else 0.0 if v == 0 else round(2 * (1 - statistics.NormalDist().cdf(float(abs(now - before)) / float(v) ** 0.5)), 6)
    return len(positives), len(negatives), float(before), float(now), p


def test_auc_changes_match_the_pairwise_definition(spark):
    rng = random.Random(12)
    sizes = {2: 80, 3: 80, 4: 3, 5: 0, 6: 40}
    scores, want = {1: {c: (rng.randint(0, 1), rng.randint(0, 9) / 10) for c in range(100)}}, {}
    for run, size in sizes.items():
        shift = 0.3 if run == 3 else 0.0
        scores[run] = {c: (int(rng.random() < 0.4), min(1.0, rng.randint(0, 9) / 10 + shift)) for c in range(size)}
        for c in list(scores[run])[: size * 9 // 10]:  # most customers keep their label, and run 6 its scores
            if c in scores[run - 1]:
                scores[run][c] = (scores[run - 1][c][0], scores[run][c][1])
    scores[7] = dict(scores[6])
    for run in range(2, 8):
        shared = [(label, scores[run - 1][c][1], score) for c, (label, score) in scores[run].items()
                  if c in scores[run - 1] and scores[run - 1][c][0] == label]
        want[run] = (run - 1, *_pairwise_auc_test(shared))
    clean = spark.createDataFrame([(10 + run, "test", c, label, score) for run, rows in scores.items() for c, (label, score) in rows.items()]
                                  + [(12, "train", 1, 1, 0.5)], "run_id long, split string, customer_id long, label int, score double")
    log = spark.createDataFrame([("e", run, 10 + run) for run in range(1, 8)] + [("other", 1, 99)], "experiment string, run int, run_id long")
    got = {r["run"]: tuple(r)[2:] for r in auc_changes(clean, log).collect()}
    assert got.keys() == want.keys()
    for run, row in want.items():
        assert got[run] == pytest.approx(row, abs=2e-6)
    assert want[7][-1] == 1.0 and want[4][-1] is None
