"""Text that a site repeats on its pages: greetings, menus and notices that extraction left in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.functions.cells import unicode_trim
from scorekit.functions.net import url_host
from scorekit.operators.joins import sized_broadcast

MIN_PAGES = 3
MIN_SHARE = 0.5


def without_site_repeats(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``url``, ``host``, ``host_pages``, ``text`` without site-wide lines, and how many were ``removed``.

    A line is site-wide when at least ``min_pages`` pages of its host and at least ``min_share`` of
    them hold it. Lines are compared trimmed, and blank ones are dropped. A null text has no lines.

    Lines are counted by digest, each page once, with partial sums before the shuffle, so a host
    with most of all pages spreads over many tasks. Few lines can stand on a good share of a
    host's pages: at most 1 / ``min_share`` times those of its average page.
    """
    lines = F.filter(F.transform(F.split(F.coalesce("text", F.lit("")), "\\n"), unicode_trim), lambda line: line != "")
    read = pages.select("url", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"), lines.alias("lines"))

    sizes = read.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    counts = (read.select("host", F.explode(F.array_distinct(F.transform("lines", digest))).alias("line"))
              .groupBy("host", "line").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= min_pages))
    repeats = (counts.join(sizes, "host").where(F.col("pages") >= F.col("host_pages") * min_share)
               .groupBy("host").agg(F.collect_set("line").alias("repeats")))
    hosts = sized_broadcast(sizes.join(repeats, "host", "left"))

    own = F.when(F.col("repeats").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("repeats", digest(line))))
    return read.join(hosts, "host").withColumn("own", own).select(
        "url", "host", "host_pages", F.array_join("own", "\n").alias("text"),
        (F.size("lines") - F.size("own")).cast("long").alias("removed"))


def digest(line: Column) -> Column:
    return F.md5(line)
