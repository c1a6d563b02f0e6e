"""Incremental versions of the jobs, as Structured Streaming queries.

Each job reads its input table as a file stream, keeps its progress and its
deduplication state in a checkpoint under ``spark.checkpoint.dir``, writes with
Spark's exactly-once file sink (or, for running totals, rewrites the full current
result each micro-batch), and stops once everything available is processed
(``availableNow``). Running a job again resumes from the checkpoint: rows already
processed are neither lost nor repeated.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.io import is_folder, list_versions, output_dir, read_latest, scoped, table_path, write_version
from scorekit.operators.metrics import accuracy_expr, confusion_counts
from scorekit.operators.models import apply_cutoff, score_positive
from scorekit.operators.runs import GROUP, apply_run_cutoffs
from scorekit.operators.search import normalise_hits
from scorekit.operators.web import page_rows, url_decisions
from scorekit.plans.churn import ROLES, SOURCES, load_model, save_model, trained_model
from scorekit.sources.churn import SOURCE_COL, typed_lines


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table read as a file stream, with the schema of its current files.

    The table's folder is watched and only files named like the table are read,
    so a table stored as one file and one stored as a folder of parts both work.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 64)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _paths(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    base = output_dir(spark, f"streams/{scoped(spark, job, data_dir)}")
    return f"{base}/output", f"{base}/checkpoint"


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep deduplication state in RocksDB so it can outgrow executor memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _append(df: DataFrame, path: str, checkpoint: str) -> None:
    query = (df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def _read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


# ---------------------------------------------------------------- URLs


def url_screen_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions for queued URLs as they arrive, against fixed host resolutions."""
    out, ckpt = _paths(spark, "url_screen_stream", data_dir)
    queue = stream_table(spark, data_dir, "url_queue")
    resolutions = spark.read.parquet(table_path(data_dir, "host_resolutions"))
    decisions = url_decisions(queue, resolutions).select("request_id", "url", "host", "allowed", "reason")
    _append(decisions, out, ckpt)
    return _read_sink(spark, out, decisions.schema)


# ---------------------------------------------------------------- search hits


def search_hits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised hits as the provider log arrives; a repeated (query_id, rank) adds nothing.

    The log has no event time, so seen keys are kept in the state store.
    """
    _use_rocksdb(spark)
    out, ckpt = _paths(spark, "search_hits_stream", data_dir)
    hits = normalise_hits(stream_table(spark, data_dir, "search_hits"))
    _append(hits, out, ckpt)
    return _read_sink(spark, out, hits.schema)


# ---------------------------------------------------------------- pages


def page_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page records as responses arrive in the store (in stored_at order).

    A response adds nothing when it is stored again, however late: seen ids are kept
    in the state store, so files may arrive in any order.
    """
    _use_rocksdb(spark)
    out, ckpt = _paths(spark, "page_records_stream", data_dir)
    responses = stream_table(spark, data_dir, "fetch_responses").dropDuplicates(["response_id"])
    resolutions = spark.read.parquet(table_path(data_dir, "host_resolutions"))
    records = page_rows(responses, resolutions, dedupe=False).drop("fetched_at")
    _append(records, out, ckpt)
    return _read_sink(spark, out, records.schema)


# ---------------------------------------------------------------- run metrics


def run_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and accuracy per run and split, kept current as scores arrive.

    Re-sent repeats add nothing, however late: seen (run, customer) keys are kept in the
    state store, so files may arrive in any order. Rows without a usable score go to a quarantine
    sink. The running totals live in the state store and every micro-batch
    rewrites the full current table as a new version.
    """
    _use_rocksdb(spark)
    out, ckpt = _paths(spark, "run_metrics_stream", data_dir)
    q_out, q_ckpt = _paths(spark, "run_metrics_stream_quarantine", data_dir)
    raw = stream_table(spark, data_dir, "run_scores")
    usable = F.col("score").isNotNull() & ~F.isnan("score")
    _append(raw.filter(~usable), q_out, q_ckpt)

    deduped = raw.filter(usable).dropDuplicates(["run_id", "customer_id"])
    clean = deduped.withColumn("split", F.lower(F.trim(F.col("split"))))
    run_log = spark.read.parquet(table_path(data_dir, "run_log"))
    counts = confusion_counts(apply_run_cutoffs(clean, run_log), GROUP)
    table = scoped(spark, "run_metrics_current", data_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.select(*GROUP, "n", "tp", "fp", "fn", "tn", accuracy_expr().alias("accuracy")), table)

    query = (counts.writeStream.outputMode("complete").option("checkpointLocation", ckpt)
             .foreachBatch(publish).trigger(availableNow=True).start())
    query.awaitTermination()
    current = read_latest(spark, table)
    if current is None:
        current = spark.createDataFrame([], "run_id bigint, split string, n bigint, tp bigint, fp bigint, "
                                            "fn bigint, tn bigint, accuracy double")
    return current


# ---------------------------------------------------------------- churn scoring


def churn_score_stream(spark: SparkSession, data_dir: str, model: PipelineModel | None = None,
                       cutoff: float = 0.146465) -> DataFrame:
    """Score customer lines of both exports as they arrive, with a model fixed before the start.

    The model and cutoff of the first run are kept beside the stream's progress and used by
    every later run, so that one output table never mixes models.

    Lines are typed and validated as in batch loading; invalid ones go to a
    quarantine sink. One row per (source, customer_id): a repeated line, even a
    late one, adds nothing (seen keys are kept in the state store).
    """
    kept = f"streams/{scoped(spark, 'churn_score_stream', data_dir)}/model"
    if not list_versions(spark, kept):
        save_model(spark, model or trained_model(spark, data_dir)[1], kept, cutoff)
    first = load_model(spark, list_versions(spark, kept)[0])
    model, cutoff = first.pipeline, first.cutoff
    _use_rocksdb(spark)
    out, ckpt = _paths(spark, "churn_score_stream", data_dir)
    q_out, q_ckpt = _paths(spark, "churn_score_stream_quarantine", data_dir)
    batch_cols: list[str] = []
    for name in SOURCES:
        batch_cols += [c for c in spark.read.parquet(table_path(data_dir, name)).columns if c not in batch_cols]
    stacked = None
    for name in SOURCES:
        s = stream_table(spark, data_dir, name).withColumn(SOURCE_COL, F.lit(name))
        for c in batch_cols:
            if c not in s.columns:
                s = s.withColumn(c, F.lit(None).cast("string"))
        s = s.select(*batch_cols, SOURCE_COL)
        stacked = s if stacked is None else stacked.unionByName(s)
    typed = typed_lines(stacked, ROLES)
    invalid = F.col("invalid_column").isNotNull()
    _append(typed.filter(invalid).select(SOURCE_COL, ROLES.key, F.col("invalid_column").alias("column_name")),
            q_out, q_ckpt)
    valid = typed.filter(~invalid).drop("invalid_column").dropDuplicates([SOURCE_COL, ROLES.key])
    scored = score_positive(model, valid).select(
        SOURCE_COL, ROLES.key, "score", apply_cutoff(F.col("score"), F.lit(cutoff)).alias("prediction"))
    _append(scored, out, ckpt)
    return _read_sink(spark, out, scored.schema)
