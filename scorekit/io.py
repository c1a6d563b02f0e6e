"""Table access and durable outputs.

Inputs are Parquet tables named ``<name>.parquet`` inside a data folder.
Outputs (typed tables, quarantines, journals, page stores, stream sinks) live under
the shared folder the cluster names in ``spark.checkpoint.dir``: it is the one
place every executor can reach and that outlives a lost executor.

Outputs are written as immutable versions ``<root>/<table>/v=<stamp>-<uuid>``.
Readers take the newest complete version, so a reader never sees a half-written
table and a failed job leaves the previous version in place.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_SUBDIR = "scorekit"
#: Tables that are merged into are divided into so many parts, in folders named by this column.
STORE_PARTS = 32
PART_COL = "key_part"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; fails when the table is missing."""
    path = os.path.join(data_dir, f"{name}.parquet")
    return spark.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for durable outputs, taken from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; scorekit writes its tables and stream "
            "checkpoints under that shared folder"
        )
    return root.rstrip("/")


def scoped(spark: SparkSession, table: str, data_dir: str) -> str:
    """A table name tied to one input folder, so stores fed from different inputs stay apart.

    The folder's full address counts: ``/data``, ``/data/`` and ``file:///data`` are one folder.
    """
    fs, jpath, _ = _hadoop_fs(spark, data_dir)
    return f"{table}-{_digest(fs.makeQualified(jpath).toString())}"


def _digest(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()[:12]


def files_digest(spark: SparkSession, path: str) -> str:
    """Changes whenever a file of the table at ``path`` is added, removed or rewritten."""
    fs, jpath, _ = _hadoop_fs(spark, path)
    files, seen = fs.listFiles(jpath, True), []
    while files.hasNext():
        status = files.next()
        seen.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return _digest("\n".join(sorted(seen)))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files at ``path``."""
    fs, jpath, _ = _hadoop_fs(spark, path)
    return fs.getContentSummary(jpath).getLength()


def output_dir(spark: SparkSession, table: str) -> str:
    return f"{shared_root(spark)}/{OUTPUT_SUBDIR}/{table}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names."""
    fs, jpath, _ = _hadoop_fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def list_versions(spark: SparkSession, table: str) -> list[str]:
    """Complete versions of an output table, oldest first."""
    base = output_dir(spark, table)
    fs, jpath, jvm = _hadoop_fs(spark, base)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{base}/{name}/_SUCCESS")):
            names.append(name)
    return [f"{base}/{n}" for n in sorted(names)]


def new_version_path(spark: SparkSession, table: str) -> str:
    """A fresh, never-used folder for the next version of ``table``."""
    stamp = f"{int(time.time() * 1000):015d}"
    return f"{output_dir(spark, table)}/v={stamp}-{uuid.uuid4().hex[:12]}"


def mark_complete(spark: SparkSession, path: str) -> None:
    """Make a version that was written in several parts visible to readers."""
    fs, _, jvm = _hadoop_fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")).close()


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``table`` and return its path."""
    path = new_version_path(df.sparkSession, table)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """Newest complete version of ``table``, or ``None`` when there is none."""
    versions = list_versions(spark, table)
    if not versions:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(versions[-1])


def read_parts(spark: SparkSession, table: str, schema) -> DataFrame:
    """A table kept by :func:`merge_rows`: the newest version of each of its parts."""
    newest: dict[str, str] = {}
    for version in list_versions(spark, table):
        fs, folder, _ = _hadoop_fs(spark, version)
        for status in fs.listStatus(folder):
            if status.getPath().getName().startswith(f"{PART_COL}="):
                newest[status.getPath().getName()] = str(status.getPath())
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*newest.values())


def merge_rows(rows: DataFrame, table: str, key: list[str], newest: list[str] | None = None, parts: int = STORE_PARTS) -> DataFrame:
    """Insert ``rows``, one per ``key``, into a kept table or replace the rows that have their key.

    With ``newest``, a stored row is only replaced by one that is larger in these columns. The
    table is divided by a hash of the key, and only parts in which a row changes are written anew:
    merging the same rows again writes nothing. Earlier versions stay, so readers aren't
    disturbed. One writer at a time: of two that change the same part at once, one is lost.
    """
    spark, columns = rows.sparkSession, rows.columns
    part = F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int")
    stored = read_parts(spark, table, rows.schema).withColumn(PART_COL, part)
    match = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in [PART_COL, *key]]

    def values(side: str, names: list[str]) -> Column:
        return F.struct(*[F.col(f"{side}.{c}") for c in names])

    if newest:
        better = values("new", newest) > values("old", newest)
    else:  # as text, since maps can't be compared
        better = F.to_json(values("new", columns)) != F.to_json(values("old", columns))
    incoming = rows.withColumn(PART_COL, part).alias("new")
    changed = (incoming.join(stored.alias("old"), match, "left").where(F.col(f"old.{PART_COL}").isNull() | better)
               .select("new.*").checkpoint())
    touched = [r[0] for r in changed.select(PART_COL).distinct().collect()]  # at most ``parts`` numbers
    if touched:
        kept = stored.where(F.col(PART_COL).isin(touched)).alias("old").join(changed.alias("new"), match, "left_anti")
        write_version(kept.unionByName(changed).hint("rebalance", PART_COL), table, [PART_COL])
    return read_parts(spark, table, rows.schema)


def write_and_reload(df: DataFrame, table: str) -> DataFrame:
    """Persist ``df`` as a new version and return a DataFrame reading it back.

    Reading back cuts the lineage: later stages start from the written files,
    so a lost executor costs a re-read and not a recomputation of the job.
    """
    path = write_version(df, table)
    return df.sparkSession.read.parquet(path)


def checkpoint_spread(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and make sure it has at least as many partitions as the
    cluster has task slots.

    Adaptive execution may coalesce a small input into one partition; iterative
    training over it would then use one core. Large inputs already have enough
    partitions and are only checkpointed.
    """
    spark = df.sparkSession
    slots = spark.sparkContext.defaultParallelism
    materialised = df.checkpoint()
    if materialised.rdd.getNumPartitions() < slots:
        materialised = materialised.repartition(slots).checkpoint()
    return materialised
