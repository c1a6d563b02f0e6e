"""URL screening, host policy and page records over stored tables.

The fetch guard decides per URL, in order: an http(s) scheme, a host, a resolved
host, and no blocked address unless private hosts are allowed. Here the same
decision is a column (``allowed``, ``reason``) over a whole queue, with DNS answers
read from a stored ``(host, addr)`` table.

Pages: a stored response is accepted on a 2xx status, its body is capped at a
byte limit, decoded as UTF-8 with replacement, and reduced to title and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.functions.html import page_title_and_text, title_or_url
from scorekit.operators.joins import drop_repeats, sized_broadcast, spread_rows
from scorekit.functions.net import (ipv4_blocked, ipv4_number, ipv6_blocked, url_host, url_scheme,
                                    with_ipv6_hex)

MAX_BYTES = 2 * 1024 * 1024
FALLBACK_CHARS = 8000


# ---------------------------------------------------------------- URLs


def screen_urls(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add scheme, host, allowed and reason ('scheme' or 'no host')."""
    scheme = url_scheme(F.col(url_col))
    host = url_host(F.col(url_col))
    reason = (F.when(~scheme.isin("http", "https"), F.lit("scheme"))
              .when(host == "", F.lit("no host")))
    return (urls.withColumn("scheme", scheme).withColumn("host", host)
            .withColumn("reason", reason).withColumn("allowed", F.col("reason").isNull()))


def classify_addresses(addrs: DataFrame, addr_col: str = "addr") -> DataFrame:
    """family (4 or 6) and blocked per address; both null for unparseable text."""
    with_hex = with_ipv6_hex(addrs.withColumn("_v4", ipv4_number(F.col(addr_col))), addr_col, "_v6")
    family = F.when(F.col("_v4").isNotNull(), F.lit(4)).when(F.col("_v6").isNotNull(), F.lit(6))
    blocked = (F.when(F.col("_v4").isNotNull(), ipv4_blocked(F.col("_v4")))
               .when(F.col("_v6").isNotNull(), ipv6_blocked(F.col("_v6"))))
    return with_hex.withColumn("family", family.cast("int")).withColumn("blocked", blocked).drop("_v4", "_v6")


def host_policy(hosts: DataFrame, resolutions: DataFrame, allow_private: bool = False) -> DataFrame:
    """One row per distinct host: n_addresses, n_blocked, allowed, reason.

    A host's addresses are the resolution rows whose host equals it ignoring
    case; a host that is itself an IP address has only itself. Rejected when
    there is no address ('unresolved'), or when any address is blocked unless
    ``allow_private`` ('private'). Unparseable addresses are never blocked.
    """
    distinct_hosts = hosts.select("host").filter(F.col("host") != "").distinct()
    literal = classify_addresses(distinct_hosts.withColumn("addr", F.col("host")))
    literal = literal.filter(F.col("family").isNotNull()).select("host", "addr", "blocked")
    answers = resolutions.select(F.lower("host").alias("host"), "addr").distinct()
    classes = classify_addresses(answers.select("addr").distinct()).select("addr", "blocked")
    resolved = (answers.join(distinct_hosts, on="host", how="left_semi")
                .join(literal.select("host"), on="host", how="left_anti")
                .join(classes, on="addr", how="left"))
    addresses = resolved.select("host", "addr", "blocked").unionByName(literal)
    stats = addresses.groupBy("host").agg(
        F.count_distinct("addr").alias("n_addresses"),
        F.count_distinct(F.when(F.col("blocked"), F.col("addr"))).alias("n_blocked"))
    out = distinct_hosts.join(stats, on="host", how="left").select(
        "host", F.coalesce("n_addresses", F.lit(0)).cast("long").alias("n_addresses"),
        F.coalesce("n_blocked", F.lit(0)).cast("long").alias("n_blocked"))
    reason = (F.when(F.col("n_addresses") == 0, F.lit("unresolved"))
              .when((F.col("n_blocked") > 0) & F.lit(not allow_private), F.lit("private")))
    return out.withColumn("allowed", reason.isNull()).withColumn("reason", reason)


def resolution_policy(resolutions: DataFrame, allow_private: bool = False) -> DataFrame:
    """One row per resolved host name (lower-cased): its blocking reason, or null.

    Built from the resolution table alone, so it can be joined to any URL
    table, static or streaming. Unparseable addresses are never blocked.
    """
    answers = resolutions.select(F.lower("host").alias("host"), "addr").distinct()
    classes = classify_addresses(answers.select("addr").distinct()).select("addr", "blocked")
    per_host = answers.join(classes, on="addr", how="left").groupBy("host").agg(
        F.max(F.coalesce(F.col("blocked"), F.lit(False))).alias("_any_blocked"))
    return per_host.select("host", F.when(F.col("_any_blocked") & F.lit(not allow_private),
                                          F.lit("private")).alias("_host_reason"))


def url_decisions(urls: DataFrame, resolutions: DataFrame, allow_private: bool = False,
                  url_col: str = "url") -> DataFrame:
    """Every URL row with host (null when empty), allowed and the first failing reason.

    The URL rows never move: the per-host policy (one row per resolved host) is
    broadcast to them when its size is within bounds, else joined by host.
    A host that is itself an IP address is judged by that address alone.
    """
    screened = screen_urls(urls, url_col)
    policy = sized_broadcast(resolution_policy(resolutions, allow_private).withColumn("_resolved", F.lit(True)))
    literal = classify_addresses(screened, "host")
    joined = literal.join(policy, on="host", how="left")
    host_reason = (F.when(F.col("family").isNotNull(),
                          F.when(F.col("blocked") & F.lit(not allow_private), F.lit("private")))
                   .when(F.col("_resolved").isNull(), F.lit("unresolved"))
                   .otherwise(F.col("_host_reason")))
    reason = F.coalesce(F.col("reason"), host_reason)
    return (joined.withColumn("reason", reason).withColumn("allowed", reason.isNull())
            .withColumn("host", F.nullif(F.col("host"), F.lit("")))
            .drop("_host_reason", "_resolved", "scheme", "family", "blocked"))


def fetch_worklist(urls: DataFrame, resolutions: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct allowed URLs without a successful response: host, requests and the first of
    them, attempts made so far and the status of the latest one."""
    queued = url_decisions(urls, resolutions).filter("allowed").groupBy("url").agg(
        F.first("host").alias("host"), F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_requested_at"))
    tried = responses.groupBy("url").agg(
        F.count_distinct("response_id").alias("attempts"),
        F.max_by("status", F.struct("fetched_at", "response_id")).cast("int").alias("last_status"),
        F.max(F.coalesce(F.col("status").between(200, 299), F.lit(False))).alias("_done"))
    return (queued.join(tried, on="url", how="left").filter(~F.coalesce("_done", F.lit(False)))
            .select("url", "host", "requests", "first_requested_at",
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_status"))


# ---------------------------------------------------------------- pages


def read_responses(responses: DataFrame) -> DataFrame:
    """One row per response id: accepted on a 2xx status; a null body reads as empty."""
    one = drop_repeats(responses, "response_id")
    return one.select(
        "response_id", "url", "status", "fetched_at",
        F.coalesce(F.col("status").between(200, 299), F.lit(False)).alias("accepted"),
        F.coalesce(F.col("body"), F.lit(b"").cast("binary")).alias("body"))


def cap_body(body: Column, max_bytes: int = MAX_BYTES) -> dict[str, Column]:
    length = F.coalesce(F.octet_length(body), F.lit(0)).cast("long")
    bytes_read = F.least(length, F.lit(max_bytes).cast("long"))
    return {
        "length": length,
        "bytes_read": bytes_read,
        "truncated": length >= F.lit(max_bytes),
        "capped": F.substring(F.coalesce(body, F.lit(b"").cast("binary")), 1, bytes_read.cast("int")),
    }


def decode_utf8(capped: Column) -> Column:
    """UTF-8 decoding whatever the declared charset; ill-formed bytes become U+FFFD."""
    return F.make_valid_utf8(capped.cast("string"))


def page_rows(responses: DataFrame, resolutions: DataFrame, max_bytes: int = MAX_BYTES,
              allow_private: bool = False, dedupe: bool = True) -> DataFrame:
    """Page records with fetched_at, one per distinct response_id.

    Bodies stay where they were read: the URL decision comes from the host
    policy joined to each row, capping, decoding and extraction are per-row
    expressions that only run for accepted rows, and responses stored twice are
    dropped on the extracted records, which are far smaller than the bodies.
    """
    decided = url_decisions(spread_rows(responses), resolutions, allow_private)
    accepted = F.coalesce(F.col("status").between(200, 299), F.lit(False))
    reason = F.coalesce(F.col("reason"), F.when(~accepted, F.lit("status")))
    rows = decided.withColumn("reason", reason).withColumn("allowed", reason.isNull())
    records = extract_pages(rows.select("response_id", "url", "fetched_at", "allowed", "reason", "body"), max_bytes)
    return records.dropDuplicates(["response_id"]) if dedupe else records


def extract_pages(rows: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Put title, text, truncated and bytes_read in the place of ``body``; null where ``allowed`` is false."""
    kept = [c for c in rows.columns if c != "body"]
    cap = cap_body(F.col("body"), max_bytes)
    ok = F.col("allowed")
    rows = rows.select(*kept, F.when(ok, decode_utf8(cap["capped"])).alias("_html"),
                       F.when(ok, cap["truncated"]).alias("truncated"),
                       F.when(ok, cap["bytes_read"]).alias("bytes_read"))
    return rows.withColumn("_page", page_title_and_text("_html")).select(
        *kept, F.when(ok, title_or_url(F.col("_page.title"), F.col("url"))).alias("title"),
        F.when(ok, F.coalesce(F.col("_page.text"), F.substring("_html", 1, FALLBACK_CHARS))).alias("text"),
        "truncated", "bytes_read")


def page_records(responses: DataFrame, resolutions: DataFrame, max_bytes: int = MAX_BYTES,
                 allow_private: bool = False) -> DataFrame:
    """Screened, status-checked, capped, decoded and extracted page records."""
    return page_rows(responses, resolutions, max_bytes, allow_private).drop("fetched_at")


def page_json(records: DataFrame) -> DataFrame:
    """Accepted records as JSON objects (non-ASCII kept literal)."""
    obj = F.to_json(F.struct("url", "title", "text", "truncated", "bytes_read"),
                    {"ignoreNullFields": "false"})
    return records.filter(F.col("allowed")).select("response_id", obj.alias("json"))


def latest_per_url(records: DataFrame) -> DataFrame:
    """The latest record per URL by fetched_at, ties to the larger response_id.

    Partial aggregation keeps one candidate per URL per partition before the
    shuffle, so a URL fetched millions of times costs no more than one fetched once.
    """
    rec = F.struct("fetched_at", "response_id", "title", "text", "truncated", "bytes_read")
    best = records.groupBy("url").agg(F.max_by(rec, F.struct("fetched_at", "response_id")).alias("_r"))
    return best.select("url", "_r.response_id", "_r.fetched_at", "_r.title", "_r.text", "_r.truncated",
                       "_r.bytes_read")


def change_rates(records: DataFrame) -> DataFrame:
    """How often the title or text of each url changed from one fetch to the next.

    ``records`` are accepted page records with ``fetched_at``. Fetches are compared within each
    hour first, and then the last page of an hour with the first one of the next, so the many
    fetches of a busy url are spread over tasks. ``changes_per_day`` is null for a single moment.
    """
    page = F.md5(F.to_json(F.struct("title", "text")))
    fetches = records.select("url", "fetched_at", "response_id", page.alias("page"),
                             F.substring(F.col("fetched_at").cast("string"), 1, 13).alias("hour"))
    before = F.lag("page").over(Window.partitionBy("url", "hour").orderBy("fetched_at", "response_id"))
    place = F.struct("fetched_at", "response_id")
    hours = fetches.withColumn("changed", before != F.col("page")).groupBy("url", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("changed").alias("inside"), F.max(F.when(F.col("changed"), F.col("fetched_at"))).alias("inside_at"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"),
        F.min_by("page", place).alias("first_page"), F.max_by("page", place).alias("last_page"))
    between = F.lag("last_page").over(Window.partitionBy("url").orderBy("hour")) != F.col("first_page")
    urls = hours.withColumn("between", between).groupBy("url").agg(
        F.sum("n").alias("fetches"), (F.sum("inside") + F.count_if("between")).alias("changes"),
        F.min("first_at").alias("first_fetched_at"), F.max("last_at").alias("last_fetched_at"),
        F.max(F.greatest("inside_at", F.when(F.col("between"), F.col("first_at")))).alias("last_changed_at"))
    apart = F.col("last_fetched_at") - F.col("first_fetched_at")
    days = sum(F.extract(F.lit(unit), apart).cast("double") / parts
               for unit, parts in (("DAY", 1), ("HOUR", 24), ("MINUTE", 1440), ("SECOND", 86400)))
    return urls.withColumn("changes_per_day", F.try_divide(F.col("changes"), days))
