"""Tables that are merged into: only what changes is written."""

from __future__ import annotations

import random
import uuid
from datetime import datetime

import pytest

from scorekit.io import list_versions, merge_rows
from scorekit.plans.pages import merge_page_store
from scorekit.plans.runs import run_journal_record


@pytest.fixture
def table():
    return f"merge-{uuid.uuid4().hex}"


def _files(df) -> set[str]:
    return set(df.inputFiles())


def test_one_changed_row_leaves_other_parts_alone(spark, table):
    rows = spark.range(500).selectExpr("CAST(id AS STRING) AS url", "id AS size", "1 AS seen")
    first = merge_rows(rows, table, ["url"])
    before = _files(first)
    assert first.count() == 500 and len(before) > 10
    second = merge_rows(spark.createDataFrame([("7", 70, 2), ("new", 1, 2)], rows.schema), table, ["url"])
    assert 1 <= len(before - _files(second)) <= 2
    want = {(str(k), 70 if k == 7 else k, 2 if k == 7 else 1) for k in range(500)} | {("new", 1, 2)}
    assert {tuple(r) for r in second.collect()} == want
    assert first.count() == 500  # readers of the version before aren't disturbed


def test_merging_the_same_rows_again_writes_nothing(spark, table):
    rows = spark.createDataFrame([("a", None), ("b", 1.5), (None, 2.0)], "url string, value double")
    merge_rows(rows, table, ["url"])
    versions = list_versions(spark, table)
    assert merge_rows(rows, table, ["url"]).count() == 3
    assert merge_rows(rows.limit(0), table, ["url"]).count() == 3
    assert list_versions(spark, table) == versions


def test_page_store_does_not_depend_on_the_order_of_batches(spark, table):
    rng = random.Random(3)
    records = [(f"u{rng.randint(0, 9)}", k, datetime(2026, 1, rng.randint(1, 5)), "t", f"text {k}", False, k) for k in range(60)]
    schema = "url string, response_id long, fetched_at timestamp, title string, text string, truncated boolean, bytes_read long"
    want = {max((r for r in records if r[0] == url), key=lambda r: (r[2], r[1])) for url in {r[0] for r in records}}
    for order in range(2):
        rng.shuffle(records)
        for start in range(0, 60, 20):
            store = merge_page_store(spark.createDataFrame(records[start:start + 20], schema), f"{table}-{order}")
        assert {tuple(r) for r in store.collect()} == want


def test_journal_keeps_one_row_per_run(spark, sf0001):
    first = run_journal_record(spark, sf0001)
    again = run_journal_record(spark, sf0001)
    assert again.count() == first.count() == first.select("experiment", "run").distinct().count()
