"""From raw documents to a training order, in stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written and read
back before the next one starts. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.io import read_table
from scorekit.llm.decontamination import find_benchmark_items
from scorekit.llm.jaccard_join import jaccard_components
from scorekit.llm.mixing import mix_sources
from scorekit.llm.quality import fit_quality, keep_good
from scorekit.llm.repeated_passages import remove_passages, repeated_passages
from scorekit.llm.tables import materialise
from scorekit.operators.joins import drop_repeats, sized_broadcast

#: Documents are dropped when the probability that they are good is below this.
MIN_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, fit_quality(docs, read_table(spark, data_dir, "labels")), MIN_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat an id are one document, and one of them stays.
    """
    others = jaccard_components(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return drop_repeats(without(docs, others), "doc_id")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id also holds out of the texts."""
    return with_length(remove_passages(docs, repeated_passages(docs)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    return without(docs, leaks.select("doc_id").distinct())


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay out the training order: a row for each time a document is read."""
    return mix_sources(docs)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is in ``ids``; texts only move if the ids are too many to broadcast."""
    return docs.join(sized_broadcast(ids), "doc_id", "left_anti").select(*docs.columns)


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is such a column, counted anew."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name)
    return docs
