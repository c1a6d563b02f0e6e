"""Shuffling a table into shards: a true permutation with computable places."""

from __future__ import annotations

import uuid

import numpy as np
import pytest

from made_up import odd_documents
from scorekit.io import output_dir
from scorekit.llm.sharding import Shuffle, assign_shards, write_shards


def _stored(df, parts: int = 1) -> str:
    path = f"{output_dir(df.sparkSession, 'sharding_tests')}/{uuid.uuid4().hex}"
    df.repartition(parts).write.parquet(path)
    return path


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 64, 65, 1000, 4097])
def test_places_are_a_permutation_that_can_be_undone(rows):
    shuffle = Shuffle(rows, 7, seed=3)
    shard, slot = shuffle.locate(np.arange(rows))
    assert sorted(slot * 7 + shard) == list(range(rows))
    assert shuffle.number_at(shard, slot).tolist() == list(range(rows))


def test_order_is_mixed_and_depends_on_the_seed():
    places = [np.add(*np.multiply(Shuffle(10_000, 16, seed).locate(np.arange(10_000)), [[1], [16]])) for seed in (0, 1)]
    assert (places[0] != places[1]).mean() > 0.99
    for place in places:
        assert abs(np.corrcoef(np.arange(10_000), place)[0, 1]) < 0.05  # neighbours don't stay together


def test_shards_hold_every_row_in_slot_order(spark, odd_documents):
    path = _stored(odd_documents.selectExpr("*", "'mine' AS shard", "0 AS SLOT"), parts=3)
    target = f"{output_dir(spark, 'sharding_tests')}/{uuid.uuid4().hex}"
    out = write_shards(spark, path, target, shards=4)
    assert {"shard_", "SLOT_", "shard", "slot"} <= set(out.columns)
    kept = out.select(odd_documents.columns)
    assert kept.exceptAll(odd_documents).count() == odd_documents.exceptAll(kept).count() == 0
    sizes = []
    for shard in range(4):
        slots = [r.slot for r in spark.read.parquet(f"{target}/shard={shard}").coalesce(1).collect()]
        assert slots == list(range(len(slots)))
        sizes.append(len(slots))
    assert max(sizes) - min(sizes) <= 1


def test_places_follow_from_the_stored_rows_alone(spark):
    path = _stored(spark.range(5000).selectExpr("id", "repeat('x', 200) AS text"), parts=3)
    whole, shuffle = assign_shards(spark, path, 5)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        split, _ = assign_shards(spark, path, 5)
        assert split.exceptAll(whole).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    files = sorted({r.f for r in spark.read.parquet(path).selectExpr("_metadata.file_path AS f").distinct().collect()})
    first = [r.id for r in spark.read.parquet(files[0]).coalesce(1).collect()]
    shard, slot = shuffle.locate(np.arange(len(first)))
    there = {r.id: (r.shard, r.slot) for r in whole.collect()}
    assert [there[i] for i in first] == list(zip(shard.tolist(), slot.tolist()))


def test_empty_table(spark):
    path = _stored(spark.createDataFrame([], "doc_id long, text string"))
    target = f"{output_dir(spark, 'sharding_tests')}/{uuid.uuid4().hex}"
    assert write_shards(spark, path, target, shards=4).count() == 0
