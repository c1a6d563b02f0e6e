"""Page jobs over stored HTTP responses: accept, cap, decode, extract, serialise, keep the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.io import merge_rows, read_table, scoped, write_and_reload
from scorekit.operators.joins import spread_rows
from scorekit.operators.web import (MAX_BYTES, cap_body, change_rates, decode_utf8, extract_pages, latest_per_url,
                                    page_json, page_records as build_page_records, page_rows, read_responses,
                                    url_decisions)
from scorekit.sources.page_files import read_bodies
from scorekit.functions.html import page_title_and_text, title_or_url

PAGE_STORE = "page_store"


def read_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each stored response by status; the table records rejections too."""
    return write_and_reload(read_responses(read_table(spark, data_dir, "fetch_responses")), "response_status")


def _capped(spark: SparkSession, data_dir: str, max_bytes: int) -> DataFrame:
    accepted = read_responses(read_table(spark, data_dir, "fetch_responses")).filter(F.col("accepted"))
    cap = cap_body(F.col("body"), max_bytes)
    return accepted.select("response_id", "url", *[v.alias(k) for k, v in cap.items()])


def cap_bodies_job(spark: SparkSession, data_dir: str, max_bytes: int = MAX_BYTES) -> DataFrame:
    return _capped(spark, data_dir, max_bytes).select("response_id", "length", "bytes_read", "truncated", "capped")


def _decoded(spark: SparkSession, data_dir: str, max_bytes: int = MAX_BYTES) -> DataFrame:
    return _capped(spark, data_dir, max_bytes).select("response_id", "url",
                                                      decode_utf8(F.col("capped")).alias("html"))


def decode_bodies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decoded(spark, data_dir).select("response_id", "html")


def extract_title_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _decoded(spark, data_dir).withColumn("page", page_title_and_text("html"))
    return pages.select("response_id", "url", title_or_url(F.col("page.title"), F.col("url")).alias("title"))


def extract_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _decoded(spark, data_dir).withColumn("page", page_title_and_text("html"))
    return pages.select("response_id", "url", F.col("page.text").alias("text"))


def page_records(spark: SparkSession, data_dir: str, max_bytes: int = MAX_BYTES,
                 allow_private: bool = False) -> DataFrame:
    """Page records for every distinct response, rejected ones with their reason; written as a table."""
    records = build_page_records(read_table(spark, data_dir, "fetch_responses"),
                                 read_table(spark, data_dir, "host_resolutions"), max_bytes, allow_private)
    return write_and_reload(records, "page_records")


def page_json_records(spark: SparkSession, data_dir: str, max_bytes: int = MAX_BYTES,
                      allow_private: bool = False) -> DataFrame:
    records = build_page_records(read_table(spark, data_dir, "fetch_responses"),
                                 read_table(spark, data_dir, "host_resolutions"), max_bytes, allow_private)
    return page_json(records)


def import_page_files(listing: DataFrame, folder: str, resolutions: DataFrame, max_bytes: int = MAX_BYTES,
                      allow_private: bool = False) -> DataFrame:
    """Page records of a crawl kept as plain files.

    ``listing`` has the ``response_id`` of each page, which is also the name of its file in
    ``folder``, and its ``url``. Files of rejected urls are never opened and give no row.
    """
    listed = listing.select("response_id", "url").dropDuplicates(["response_id"])
    allowed = url_decisions(listed, resolutions, allow_private).filter("allowed").select("response_id", "url", "allowed")
    return extract_pages(read_bodies(spread_rows(allowed), folder, "response_id", max_bytes), max_bytes).drop("allowed")


def accepted_with_fetch_time(responses: DataFrame, resolutions: DataFrame, max_bytes: int = MAX_BYTES,
                             allow_private: bool = False) -> DataFrame:
    return page_rows(responses, resolutions, max_bytes, allow_private).filter(F.col("allowed"))


def page_change_rates(spark: SparkSession, data_dir: str, max_bytes: int = MAX_BYTES, allow_private: bool = False) -> DataFrame:
    """How often each page really changed between downloads, to decide how soon to fetch it again."""
    return change_rates(accepted_with_fetch_time(read_table(spark, data_dir, "fetch_responses"),
                                                 read_table(spark, data_dir, "host_resolutions"), max_bytes, allow_private))


def merge_page_store(new_records: DataFrame, store: str = PAGE_STORE) -> DataFrame:
    """Upsert accepted records into the page store keyed by url; newer fetches win.

    The winner is the largest (fetched_at, response_id) per url, so the result does
    not depend on batch order and re-merging the same records changes nothing. Only
    the parts of the store that hold a changed url are written.
    """
    cols = ["url", "response_id", "fetched_at", "title", "text", "truncated", "bytes_read"]
    return merge_rows(latest_per_url(new_records.select(*cols)), store, ["url"], newest=["fetched_at", "response_id"])


def page_latest_per_url(spark: SparkSession, data_dir: str, max_bytes: int = MAX_BYTES, allow_private: bool = False) -> DataFrame:
    """Merge the accepted pages into the page store. Each pair of settings has a store of its own."""
    accepted = accepted_with_fetch_time(read_table(spark, data_dir, "fetch_responses"),
                                        read_table(spark, data_dir, "host_resolutions"), max_bytes, allow_private)
    usual = (max_bytes, allow_private) == (MAX_BYTES, False)
    store = PAGE_STORE if usual else f"{PAGE_STORE}-{max_bytes}-{'any' if allow_private else 'public'}"
    return merge_page_store(accepted, scoped(spark, store, data_dir))
