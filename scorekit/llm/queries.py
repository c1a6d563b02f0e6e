"""The corpus jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Tables: ``documents(doc_id, text, lang, source)``, ``labels(doc_id, quality)``,
``benchmark(item_id, text)``, ``embeddings(vec_id, embedding)`` and ``pages(page_id, url, html)``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.io import output_dir, read_table, table_path
from scorekit.llm.decontamination import find_benchmark_items
from scorekit.llm.jaccard_join import jaccard_components
from scorekit.llm.licences import scan_licences
from scorekit.llm.main_text import extract_main_text
from scorekit.llm.mixing import mix_sources
from scorekit.llm.neighbours import nearest_neighbours
from scorekit.llm.quality import score_quality
from scorekit.llm.repeated_passages import repeated_passages
from scorekit.llm.sharding import write_shards
from scorekit.llm.tables import materialise, remove_at_exit
from scorekit.llm.token_counts import count_tokens
from scorekit.llm.warc import read_archive, write_archive

TOKENIZER = "word_bpe_49k.json"
SHARDS = 16


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a third of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scores = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens, to plan training budgets and find texts over the context length."""
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences that every document names or quotes."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items inside documents."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80 % of their five-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive, read it back and report what each record holds."""
    pages = read_table(spark, data_dir, "pages")
    path = f"{output_dir(spark, 'archives')}/{uuid.uuid4().hex}"
    write_archive(pages, path)
    id_type = pages.schema["page_id"].dataType
    records = materialise(read_archive(spark, path).select(
        F.col("page_id").cast(id_type).alias("page_id"), "record_type", F.col("refers_to").cast(id_type).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("read_digest")), "records")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = records.where("record_type = 'response'").withColumnRenamed("read_digest", "payload_digest")
    stored = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["refers_to"])
    revisits = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(stored, "refers_to", "left")
    return responses.select(*columns).unionByName(revisits.select(*columns))


def source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay out a training order that mixes the sources of all documents."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that an earlier document also holds."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards of equal row counts and report what each slot holds."""
    path = f"{output_dir(spark, 'shards')}/{uuid.uuid4().hex}"
    shards = write_shards(spark, table_path(data_dir, "documents"), path, SHARDS)
    remove_at_exit(spark, path)
    return shards.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
