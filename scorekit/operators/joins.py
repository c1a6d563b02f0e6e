"""Join helpers that keep large tables in place."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 64 << 20


def sized_broadcast(small: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``small`` marked for broadcast when its values take at most ``max_bytes``, else as is.

    The side is checkpointed first (into ``spark.checkpoint.dir``) so measuring it
    and joining it do not compute it twice. Beyond the bound the join falls back
    to a shuffle join, which adaptive execution can still split for skewed keys.
    """
    materialised = small.checkpoint(eager=True)
    value_bytes = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in small.columns]
    size = materialised.agg(F.sum(reduce(add, value_bytes).cast("long"))).first()[0] or 0
    return F.broadcast(materialised) if size <= max_bytes else materialised


def drop_repeats(df: DataFrame, key: str) -> DataFrame:
    """One row per value of ``key``; rows without one all stay.

    Only rows whose key repeats are shuffled: the repeated keys are found on the key
    column alone, so wide rows that appear once never move.
    """
    repeated = sized_broadcast(df.groupBy(key).count().where("count > 1").select(key))
    once = df.join(repeated, on=key, how="left_anti").select(*df.columns)
    return once.unionByName(df.join(repeated, on=key, how="left_semi").dropDuplicates([key]))


def spread_rows(df: DataFrame) -> DataFrame:
    """A table read from files, over at least as many partitions as there are task slots.

    A small table stored as one file is read as one partition; CPU-heavy per-row
    work (text extraction) would then use one core. Only tables with fewer file
    splits than slots move; others, and streams, are returned unchanged.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
