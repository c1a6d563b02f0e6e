"""Customer exports stored as header CSV files.

Each file is read on its own with every column as text: one read over several
files would align columns by position, and files may order their columns
differently. Typing, missing-value tokens and validation then work exactly as
for any other text export (see :mod:`scorekit.sources.churn`).

A quoted cell may hold line breaks, so a line isn't always a record, and a task that starts in the
middle of a file can't tell by itself. The number of quotes before it can: it is odd inside a
cell. Quotes are counted once for each block of the file, and then all blocks are read in parallel.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Quotes inside a quoted cell are doubled, and a quoted cell may hold line breaks.
FORMAT = {"quote": '"', "escape": '"', "multiLine": "true"}


def read_csv_export(spark: SparkSession, path: str, key: str = "customer_id") -> DataFrame:
    """One header CSV as text columns, the key cast to BIGINT; fails if the file is missing."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        raise FileNotFoundError(path)
    header = spark.read.options(header=True, **FORMAT).csv(path).columns
    schema = ", ".join(f"`{name.replace('`', '``')}` STRING" for name in header)
    # Cells keep their text; an empty cell reads as null, which typing treats like ''.
    # A generator's columns are computed once; a plain struct would be parsed again for every use of a cell.
    df = csv_records(spark, path).select(F.inline(F.array(F.from_csv("record", schema, FORMAT))))
    if key in df.columns:
        # Exports that passed through a float column write whole numbers as 2.0.
        df = df.withColumn(key, F.expr(f"try_cast(regexp_replace(trim(`{key}`), '[.]0*$', '') AS BIGINT)"))
    return df


def read_csv_exports(spark: SparkSession, paths: dict[str, str], key: str = "customer_id") -> dict[str, DataFrame]:
    """Several exports by name, each read separately (see module docstring)."""
    return {name: read_csv_export(spark, path, key) for name, path in paths.items()}


def export_names(paths: list[str]) -> dict[str, str]:
    """Export names from file names, for instance ``churn_source_a.csv`` -> ``churn_source_a``."""
    return {os.path.splitext(os.path.basename(p))[0]: p for p in paths}


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: the text of every CSV record after the header, for a file or a folder of files.

    Cells that hold quotes must stand in quotes themselves, as the format demands.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    quotes = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"'), F.lit("")))
    so_far = F.sum("quotes").over(Window.partitionBy("file").orderBy("block"))
    blocks = (lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes")).select(
        "file", "block", ((so_far - F.col("quotes")) % 2 == 1).alias("begins_inside"), (so_far % 2 == 1).alias("ends_inside"))
        .checkpoint())
    # One row for each block of the file system; a broadcast join leaves the lines in order.
    records = lines.join(F.broadcast(blocks), ["file", "block"]).mapInArrow(_whole_records, "record string")
    cut = blocks.where("begins_inside OR ends_inside")
    if cut.limit(1).count():
        pieces = lines.join(F.broadcast(cut), ["file", "block"]).mapInArrow(
            _cut_records, "file string, block long, begins boolean, piece string")
        began = F.last(F.when(F.col("begins"), F.col("block")), ignorenulls=True).over(
            Window.partitionBy("file").orderBy("block", "begins"))
        whole = pieces.withColumn("began", began).where("began IS NOT NULL").groupBy("file", "began").agg(
            F.array_sort(F.collect_list(F.struct("block", "begins", "piece")))["piece"].alias("pieces"))
        records = records.unionByName(whole.select(F.array_join("pieces", "\n").alias("record")))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")


@dataclass
class _Block:
    """A block's lines as they are read; ``held`` are those of a record that isn't complete yet."""

    file: str
    start: int
    inside: bool
    begun: bool         # whether the record held begins in this block
    header: bool        # whether the next record is the header
    held: list[str] = field(default_factory=list)


def _whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records that begin and end in the same block."""
    for _, records, _ in _read_blocks(batches):
        yield pa.RecordBatch.from_arrays([records], ["record"])


def _cut_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of records that the borders of blocks cut off, and whether the record begins there."""
    for block, _, pieces in _read_blocks(batches):
        for begins, piece in pieces:
            yield pa.RecordBatch.from_pylist([{"file": block.file, "block": block.start, "begins": begins, "piece": piece}])


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Block, pa.Array, list[tuple[bool, str]]]]:
    """For each stretch of lines: its block, the whole records in it, and pieces of records cut off."""
    block = None
    for batch in batches:
        starts = batch.column("block").to_numpy()
        files = batch.column("file").dictionary_encode().indices.to_numpy()
        borders = np.flatnonzero((starts[1:] != starts[:-1]) | (files[1:] != files[:-1])) + 1
        for first, end in zip([0, *borders], [*borders, len(starts)]):
            if first == end:
                continue
            file, start = batch.column("file")[first].as_py(), int(starts[first])
            if block is None or (block.file, block.start) != (file, start):
                yield from _left_over(block)
                inside = batch.column("begins_inside")[first].as_py()
                block = _Block(file, start, inside, begun=not inside, header=start == 0)
            yield block, *_read_lines(block, batch.column("line").slice(first, end - first))
    yield from _left_over(block)


def _left_over(block: _Block | None) -> Iterator[tuple[_Block, pa.Array, list[tuple[bool, str]]]]:
    if block is not None and block.held and not block.header:
        yield block, pa.array([], pa.string()), [(block.begun, "\n".join(block.held))]


def _read_lines(block: _Block, lines: pa.Array) -> tuple[pa.Array, list[tuple[bool, str]]]:
    quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
    after = (np.cumsum(quotes) + block.inside) % 2 == 1
    before = np.concatenate([[block.inside], after[:-1]])
    single = ~before & ~after
    if block.header and single[0]:
        single[0] = block.header = False
    joined, pieces, at = [], [], 0
    for end in np.flatnonzero(before & ~after):    # the last lines of records with line breaks
        opens = at if before[at] else at + int(np.flatnonzero(after[at:end])[0])
        record = "\n".join(block.held + lines.slice(opens, end + 1 - opens).to_pylist())
        if not block.begun:
            pieces.append((False, record))
        elif not block.header:
            joined.append(record)
        block.held, block.begun, block.header, at = [], True, False, int(end) + 1
    if after[-1]:
        opens = at if before[at] else at + int(np.flatnonzero(after[at:])[0])
        block.held += lines.slice(opens).to_pylist()
    block.inside = bool(after[-1])
    return pa.concat_arrays([lines.filter(pa.array(single)), pa.array(joined, lines.type)]), pieces
