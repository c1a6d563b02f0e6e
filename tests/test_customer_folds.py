"""Folds that keep customers whole, value patterns of two tables, and reasons for scores."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from scorekit.operators.metrics import roc_auc
from scorekit.operators.patterns import pattern_shares
from scorekit.operators.splits import group_folds
from scorekit.plans import churn


def _folds(rows, k=5):
    fold_of, classes, sizes = {}, Counter(), Counter()
    for r in rows:
        assert fold_of.setdefault(r["customer_id"], r["fold"]) == r["fold"]
        classes[r["churn"], r["fold"]] += 1
        sizes[r["customer_id"]] += 1
    for label in (0, 1):
        share = sum(classes[label, f] for f in range(k)) / k
        assert all(abs(classes[label, f] - share) <= 3 * max(sizes.values()) for f in range(k))
    return fold_of


def test_folds_keep_customers_whole_and_classes_even(spark):
    """Customers with one to four lines, some with both labels."""
    lines = [(c, int((c + copy * (c % 7 == 0)) % 3 == 0), copy) for c in range(900) for copy in range(1 + c % 4)]
    df = spark.createDataFrame(lines, "customer_id long, churn int, copy int")
    folds = _folds(group_folds(df, "churn", "customer_id", 5, seed=1).collect())
    assert len(folds) == 900
    again = group_folds(df.orderBy(F.desc("copy")).repartition(7), "churn", "customer_id", 5, seed=1)
    assert _folds(again.collect()) == folds
    assert _folds(group_folds(df, "churn", "customer_id", 5, seed=2).collect()) != folds


def test_rows_without_a_group_share_a_fold(spark):
    df = spark.createDataFrame([(None, 1), (None, 0), (5, 1)], "customer_id long, churn int")
    rows = group_folds(df, "churn", "customer_id", 2, seed=1).collect()
    assert len(rows) == 3 and len({r["fold"] for r in rows if r["customer_id"] is None}) == 1
    assert group_folds(df.limit(0), "churn", "customer_id", 2, seed=1).count() == 0


def test_every_line_is_scored_by_a_forest_that_never_saw_its_customer(spark, sf0001):
    scored = churn.churn_out_of_fold_scores(spark, sf0001, k=3).checkpoint()
    rows = scored.collect()
    _folds(rows, 3)
    keys = {(r["source"], r["customer_id"], r["copy"]) for r in rows}
    assert keys == {tuple(r) for r in churn.churn_stratified_split(spark, sf0001).select(*churn.LINE_KEY).collect()}
    copies = scored.groupBy("source", "customer_id").agg(F.count_distinct("score").alias("n"))
    assert copies.filter("n != 1").count() == 0
    assert roc_auc(scored, [], label="churn").first()["roc_auc"] > 0.7


def _shares(rows, least):
    """All patterns by trying every subset."""
    counts, totals = {"a": Counter(), "b": Counter()}, Counter(source for source, _ in rows)
    for source, items in rows:
        for n in range(1, len(items) + 1):
            counts[source].update(" & ".join(part) for part in combinations(sorted(items), n))
    every = {p: tuple(counts[s][p] / max(1, totals[s]) for s in "ab") for p in counts["a"] | counts["b"]}
    return {p: pair for p, pair in every.items() if max(pair) >= least}


def test_pattern_shares_equal_all_subsets_and_find_a_shifted_pair(spark):
    """In table a the plan follows the region; in table b it doesn't. Each alone is spread alike."""
    rows = []
    for i in range(240):
        for source in "ab":
            region = i % 2
            plan = region if source == "a" else (i // 2) % 2
            rows.append((source, [f"region={region}", f"plan={plan}", f"size={i % 3}", *(["rare=1"] if i == 0 else [])]))
    rows += [("a", [])] * 2
    df = spark.createDataFrame(rows, "source string, items array<string>")
    got = pattern_shares(df, "a", "b", 0.05).collect()
    want = _shares(rows, 0.05)
    assert {r["pattern"] for r in got} == set(want) and len(got) == len(want)
    assert all((r["support_a"], r["support_b"]) == pytest.approx(want[r["pattern"]]) for r in got)
    assert got[0]["pattern"].startswith("plan=") and " & region=" in got[0]["pattern"] and got[0]["size"] == 2
    assert [abs(r["difference"]) for r in got] == sorted((abs(r["difference"]) for r in got), reverse=True)
    assert pattern_shares(df.limit(0), "a", "b").count() == 0


def test_patterns_of_the_exports(spark, sf0001):
    rows = {r["pattern"]: r for r in churn.churn_drift_patterns(spark, sf0001).collect()}
    lines = churn.valid_lines(spark, sf0001).filter("source = 'churn_source_a'")
    assert rows["churn=1"]["support_a"] == pytest.approx(lines.filter("churn = 1").count() / lines.count())
    for pattern, r in rows.items():
        for item in pattern.split(" & "):
            assert r["support_a"] <= rows[item]["support_a"] and r["support_b"] <= rows[item]["support_b"]


def test_reasons_are_the_features_whose_typical_value_lowers_the_score(spark, sf0001):
    split, model = churn.trained_model(spark, sf0001)
    lines = split.limit(200).checkpoint()
    typical = {"support_calls": 2.0, "gender": "Female", "age": 40.0}
    got = churn.score_reasons(lines, model, typical, top=2, key=churn.LINE_KEY).collect()
    plain = {c: {tuple(r[k] for k in churn.LINE_KEY): r["score"]
                 for r in churn.score_positive(model, lines.withColumn(c, F.lit(v)) if c != "none" else lines).collect()}
             for c, v in {**typical, "none": None}.items()}
    assert any(r["reasons"] for r in got)
    for r in got:
        key = tuple(r[k] for k in churn.LINE_KEY)
        effects = [(plain["none"][key] - plain[c][key], c) for c in typical]
        want = sorted([e for e in effects if e[0] > 0], key=lambda e: -e[0])[:2]
        assert r["reasons"] == [c for _, c in want]
        assert r["effects"] == pytest.approx([e for e, _ in want])


def test_a_typical_or_missing_number_is_no_reason(spark, sf0001):
    rows = churn.churn_score_reasons(spark, sf0001).collect()
    assert len(rows) == churn.valid_lines(spark, sf0001).select("source", "customer_id").distinct().count()
    missing = {(r["source"], r["customer_id"]) for r in churn.valid_lines(spark, sf0001).filter("age IS NULL").collect()}
    for r in rows:
        assert len(r["reasons"]) == len(r["effects"]) <= 3
        assert all(-1e-9 <= r["score"] - e <= 1 for e in r["effects"])
        assert "age" not in r["reasons"] or (r["source"], r["customer_id"]) not in missing


def test_training_takes_its_own_share_and_seed(spark, sf0001):
    sizes = {r["split"]: r["n"] for r in churn.churn_train_evaluate(spark, sf0001, test_share=0.4, seed=7, cutoff=0.5).collect()}
    assert sizes["test"] == -(-4 * sum(sizes.values()) // 10)
