"""Web archives: pages written as WARC records and read back.

Each page becomes an HTTP response with chunked framing. A page whose payload another page
already holds becomes a revisit record without payload. Responses longer than a segment are
split into continuation records, which the reader groups by the identifier of their origin,
orders by segment number and checks against the total length.

Records are separated by a blank line and the next record's version line, so Spark's text
source cuts the files into records and no task holds a whole file. The writer places chunk
borders so that no version line appears inside a record.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

VERSION = b"WARC/1.1"
SEPARATOR = "\r\n\r\nWARC/1.1\r\n"
CHUNK_BYTES = 8192
SEGMENT_BYTES = 32 << 10
#: Smaller payloads are always stored: a revisit record would not be shorter.
MIN_REVISIT_BYTES = 100

_INSIDE_VERSION = re.compile(rb"WARC(?=/1\.1)")
_HEADER = re.compile(rb"^([^:\r\n]+):[ \t]*([^\r\n]*)", re.M)
_PARSED = ("record_id string, record_type string, page_id string, url string, refers_to string, payload_digest string, "
           "origin_id string, segment int, total_length long, block binary")


def chunked(payload: bytes) -> bytes:
    """``payload`` in HTTP chunked framing, with a border inside every version line it holds."""
    borders = sorted({m.end() for m in _INSIDE_VERSION.finditer(payload)} | set(range(0, len(payload), CHUNK_BYTES)) | {len(payload)})
    out = []
    for start, end in zip(borders, borders[1:]):
        if end > start:
            out += [b"%x\r\n" % (end - start), payload[start:end], b"\r\n"]
    return b"".join([*out, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body, or None where the framing is broken."""
    out, at = [], 0
    while True:
        stop = body.find(b"\r\n", at)
        try:
            length = int(body[at:stop].split(b";")[0], 16) if stop > 0 else -1
        except ValueError:
            length = -1
        if length < 0 or stop + 2 + length > len(body):
            return None
        if not length:
            return b"".join(out)
        out.append(body[stop + 2:stop + 2 + length])
        at = stop + 4 + length


def segments(block: bytes, size: int) -> list[bytes]:
    """``block`` in parts of at most ``size`` bytes."""
    return [block[start:start + size] for start in range(0, len(block), size)]


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    return b"".join([VERSION, b"\r\n", "\r\n".join(lines).encode(), b"\r\nContent-Length: %d\r\n\r\n" % len(block), block])


def page_records(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str, segment_bytes: int) -> list[bytes]:
    """The WARC records of one page."""
    name = f"<urn:uuid:{uuid.uuid4()}>"
    fields = {
        "WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}", "Page-ID": page_id, "Content-Type": "application/http; msgtype=response",
    }
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        fields |= {"WARC-Type": "revisit", "Refers-To-Page-ID": refers_to,
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        return [_record(fields, head + b"\r\n")]
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = segments(block, segment_bytes)
    if len(parts) == 1:
        return [_record(fields, block)]
    records = [_record(fields | {"WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        records.append(_record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part))
    return records


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write gzipped WARC files of ``pages`` to the new folder ``path``.

    Null pages have an empty payload. Of equal payloads of at least ``MIN_REVISIT_BYTES``
    bytes the page with the smallest id is stored; rows that repeat its id are stored too.
    """
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(F.col(html_column), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    stored = (rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1 AND stored IS NOT NULL"))
    again = F.col("page_id").isNull() | (F.col("page_id") > F.col("stored"))
    rows = rows.join(stored.select("digest", "stored"), "digest", "left").select(
        "page_id", "url", "digest", F.when(again, F.col("stored")).alias("refers_to"),
        F.when(F.col("stored").isNull() | ~again, F.col("payload")).alias("payload"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                columns = (part.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to"))
                records = [r for page_id, url, payload, digest, refers_to in zip(*columns)
                           for r in page_records(page_id, url, payload or b"", digest, refers_to, date, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])

    (rows.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = [_fields(record) for record in batch.column("value").slice(start, 500).to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


_ARROW = pa.schema([(name, {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[kind])
                    for name, kind in (column.split() for column in _PARSED.split(", "))])


def _fields(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    found = {k.decode().lower(): v.decode("utf-8", "replace") for k, v in _HEADER.findall(head)}
    length = int(found.get("content-length", 0))
    number, total = found.get("warc-segment-number"), found.get("warc-segment-total-length")
    return {
        "record_id": found.get("warc-record-id"), "record_type": found.get("warc-type"), "page_id": found.get("page-id"),
        "url": found.get("warc-target-uri"), "refers_to": found.get("refers-to-page-id"),
        "payload_digest": found.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        "origin_id": found.get("warc-segment-origin-id") or found.get("warc-record-id"),
        "segment": int(number) if number else None, "total_length": int(total) if total else None,
        "block": block[:length] if len(block) >= length else None,
    }


@F.pandas_udf(BinaryType())
def http_payload(blocks):
    """Payload of HTTP responses, chunked framing decoded; null where it is broken."""
    def payload(block):
        if block is None:
            return None
        head, _, body = block.partition(b"\r\n\r\n")
        return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
    return blocks.map(payload)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The pages of an archive: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` as recorded and ``payload``.

    Ids are strings. The payload is null for revisits and for responses with a missing or
    cut segment or broken framing.
    """
    raw = spark.read.option("lineSep", SEPARATOR).text(path)
    segmented = F.lower(F.concat(F.lit("\n"), F.substring_index("value", "\r\n\r\n", 1))).contains("\nwarc-segment-number:")
    columns = ["page_id", "url", "record_type", "refers_to", "payload_digest"]
    to_bytes = F.col("value").cast("binary").alias("value")
    whole = raw.where(~segmented).select(to_bytes).mapInArrow(_parse, _PARSED).where("page_id IS NOT NULL OR record_type <> 'continuation'")
    parts = F.array_sort(F.collect_list(F.struct("segment", "block")))
    first = [F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in columns]
    joined = (
        raw.where(segmented).select(to_bytes).mapInArrow(_parse, _PARSED).groupBy("origin_id")
        .agg(*first, F.max("total_length").alias("total_length"), parts.alias("parts"))
        .withColumn("block", F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["block"])))
        .withColumn("block", F.when(F.octet_length("block") == F.col("total_length"), F.col("block")))
    )
    pages = whole.select(*columns, "block").unionByName(joined.select(*columns, "block"))
    return pages.select(*columns, http_payload(F.when(F.col("record_type") == "response", F.col("block"))).alias("payload"))
