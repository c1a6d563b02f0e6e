"""Shuffle a stored table into shards, with a place for every row that anyone can compute.

Rows are numbered as they are stored: files in the order of their paths, rows in the order of
their file. A Feistel network permutes these numbers, so the place of a row follows from its
number, the number of rows and a seed alone. There is no sort, no random column and no table of
places: a training process finds row 17 of shard 3, or the shard of row 1,000,000, by arithmetic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorekit.io import stored_bytes
from scorekit.llm.words import mix
from scorekit.operators.joins import sized_broadcast

ROUNDS = 6
#: About how many bytes of the stored table one task writes; larger shards get several files.
PART_BYTES = 64 << 20


@dataclass(frozen=True)
class Shuffle:
    """A permutation of ``rows`` row numbers, dealt out over ``shards`` shards in turn.

    Shard sizes differ by one row at most, and the slots of a shard run from 0 without gaps.
    """

    rows: int
    shards: int
    seed: int = 0

    def locate(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shard and slot of each row number."""
        position = self._walk(np.asarray(numbers, np.uint64), forward=True)
        return position % self.shards, position // self.shards

    def number_at(self, shard: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """The number of the row that stands in each slot; undoes :meth:`locate`."""
        position = np.asarray(slot, np.uint64) * np.uint64(self.shards) + np.asarray(shard, np.uint64)
        return self._walk(position, forward=False)

    def _walk(self, numbers: np.ndarray, forward: bool) -> np.ndarray:
        """Permute 0 .. rows - 1. The network permutes a power of four that is at least as
        large; a number that leaves the range goes through it again until it is back."""
        out = self._network(numbers, forward)
        outside = np.flatnonzero(out >= self.rows)
        while len(outside):
            out[outside] = self._network(out[outside], forward)
            outside = outside[out[outside] >= self.rows]
        return out.astype(np.int64)

    def _network(self, numbers: np.ndarray, forward: bool) -> np.ndarray:
        half = np.uint64(max(1, math.ceil(max(self.rows - 1, 1).bit_length() / 2)))
        mask = (np.uint64(1) << half) - np.uint64(1)
        left, right = numbers >> half, numbers & mask
        keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(self.seed % (1 << 32)) * np.uint64(ROUNDS + 1))
        if forward:
            for key in keys:
                left, right = right, left ^ (mix(right + key) & mask)
        else:
            for key in keys[::-1]:
                left, right = right ^ (mix(left + key) & mask), left
        return (left << half) | right


def assign_shards(spark: SparkSession, path: str, shards: int, seed: int = 0) -> tuple[DataFrame, Shuffle]:
    """The Parquet table at ``path`` with each row's ``shard`` and ``slot``, and the shuffle itself.

    Places depend on the stored rows only, not on how Spark splits the files. No row moves: all
    it needs besides its own place in its file is one number per file. No value of a row
    matters, so nulls, repeated rows and long texts are rows like any other. Columns of the table
    called ``shard`` or ``slot`` get an underscore at their end. An empty table gives no rows.
    """
    table = spark.read.parquet(path)
    stored = table.metadataColumn("_metadata")
    files = (table.select(stored["file_path"].alias("file")).groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
             .checkpoint())
    shuffle = Shuffle(files.agg(F.sum("rows")).first()[0] or 0, shards, seed)
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # over one row per file
    offsets = sized_broadcast(files.select("file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")))

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        shard, slot = shuffle.locate(numbers.to_numpy())
        return pd.Series(slot * shards + shard)

    row = F.struct(*[table[f"`{name}`"].alias(free) for name, free in zip(table.columns, _free_names(table.columns))])
    placed = (table.select(row.alias("row"), stored["file_path"].alias("file"), stored["row_index"].alias("at"))
              .join(offsets, "file").select("row", place(F.col("before") + F.col("at")).alias("place")))
    return placed.select("row.*", F.expr(f"CAST(place % {shards} AS INT)").alias("shard"),
                         F.expr(f"place DIV {shards}").alias("slot")), shuffle


def write_shards(spark: SparkSession, path: str, target: str, shards: int, seed: int = 0) -> DataFrame:
    """Write the table at ``path`` in shuffled order to ``target`` and return it read back.

    Shards are folders ``shard=<number>``; their files, in the order of their names, hold the
    slots in order. Every text moves once, straight to the task that writes its stretch of slots.
    """
    placed, shuffle = assign_shards(spark, path, shards, seed)
    parts = max(1, math.ceil(stored_bytes(spark, path) / (shards * PART_BYTES)))
    slots = max(1, math.ceil(shuffle.rows / shards))
    stretch = F.expr(f"CAST(shard * {parts} + slot * {parts} DIV {slots} AS INT)")
    (placed.repartitionById(shards * parts, stretch).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").option("compression", "zstd").parquet(target))
    return spark.read.schema(placed.schema).parquet(target)


def _free_names(columns: list[str]) -> list[str]:
    """``columns`` with an underscore after those that would be taken for a place."""
    taken = {"shard", "slot", *map(str.lower, columns)}
    free = []
    for name in columns:
        if name.lower() in ("shard", "slot"):
            while name.lower() in taken:
                name += "_"
            taken.add(name.lower())
        free.append(name)
    return free
