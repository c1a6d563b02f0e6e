"""Intermediate tables of multi-step jobs.

A step whose result is read more than once is written as Parquet under the shared
folder named by ``spark.checkpoint.dir`` and read back. That cuts the lineage: a lost
executor costs a re-read, not a recomputation. The folders are new for every run and
are removed when the session's JVM ends.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scorekit.io import output_dir


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and return it read back."""
    spark = df.sparkSession
    path = f"{output_dir(spark, 'intermediate')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have a folder that this run wrote removed when the session's JVM ends."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """One Arrow table per run of equal values of an integer ``column``.

    For partitions sorted by that column: groups that continue in the next batch are put
    together, and only one group is held at a time.
    """
    held: list[pa.RecordBatch] = []
    value = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for start, end in zip(cuts, cuts[1:]):
            if held and values[start] != value:
                yield pa.Table.from_batches(held)
                held = []
            value = values[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)
