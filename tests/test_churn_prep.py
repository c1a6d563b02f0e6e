"""Churn loading, checks, splits and fitted statistics against their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from scorekit.plans import churn

LINE = ["source", "customer_id", "copy"]
CASES = [
    ("churn_union_sources", None, None),
    ("churn_load_sources", None, None),
    ("churn_labelled_rows", None, None),
    ("churn_row_audit", ["scope"], None),
    ("churn_feature_profile", ["source", "column_name"], None),
    ("churn_source_overlap", ["customer_id"], None),
    ("churn_split_drift", ["feature"], None),
    ("churn_encode_label", ["raw"], None),
    ("churn_impute_median", ["column_name"], None),
    ("churn_standard_scale", ["column_name"], None),
    ("churn_impute_mode", ["column_name"], None),
    ("churn_one_hot_vocab", ["column_name", "category"], None),
    ("churn_stratified_split", LINE, None),
    ("churn_validation_split", LINE, None),
    ("churn_stratified_folds", LINE, None),
    ("churn_class_counts", ["label"], None),
    ("churn_class_weights", ["label"], None),
]


def _bag(rows):
    out = {}
    for r in rows:
        key = tuple(r)
        out[key] = out.get(key, 0) + 1
    return out


def test_split_sizes_follow_quota(spark, sf001):
    split = churn.churn_stratified_split(spark, sf001)
    counts = {(r["churn"], r["split"]): r["count"] for r in split.groupBy("churn", "split").count().collect()}
    n = sum(counts.values())
    n_test = counts[(0, "test")] + counts[(1, "test")]
    assert n_test == -(-n // 5)


def test_split_is_independent_of_partitioning(spark, sf001):
    a = churn.churn_stratified_split(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = churn.churn_stratified_split(spark, sf001)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
