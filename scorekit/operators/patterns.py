"""Combinations of values that many rows share, and how their shares differ between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.io import checkpoint_spread

MIN_SHARE = 1 / 20


def pattern_shares(rows: DataFrame, first: str, second: str, min_share: float = MIN_SHARE) -> DataFrame:
    """Patterns that at least ``min_share`` of the rows of one of two sources hold.

    ``rows`` has ``source`` and ``items``, a set of texts. A pattern is a set of items. Returns
    ``pattern`` (its items in order, joined by ' & '), ``size``, the exact shares ``support_a`` and
    ``support_b`` (0 for a source without rows) and their ``difference``, the largest first.

    Patterns grow by one item at a time, and only those frequent enough are grown, since no
    pattern is more frequent than its parts. Rows with equal items are counted first and then
    treated as one, so the work after that depends on how many different rows there are.
    """
    counts = [F.count_if(F.col("source") == name).alias(n) for name, n in ((first, "a"), (second, "b"))]
    baskets = checkpoint_spread(rows.groupBy(F.array_sort("items").alias("items")).agg(*counts)
                                .withColumn("pattern", F.array().cast("array<string>")))
    totals = baskets.agg(F.sum("a").alias("a"), F.sum("b").alias("b")).first()
    total_a, total_b = totals["a"] or 0, totals["b"] or 0

    def share(count: str, total: int):
        return F.col(count) / F.lit(float(max(total, 1)))

    found = []
    while True:
        # Items are added in order, so each pattern is reached in one way only.
        last = F.coalesce(F.try_element_at("pattern", F.lit(-1)), F.lit(""))
        longer = baskets.withColumn("_last", last).select(
            "items", "a", "b", "pattern", F.explode(F.filter("items", lambda item: item > F.col("_last"))).alias("_item")
        ).select("items", "a", "b", F.concat("pattern", F.array("_item")).alias("pattern"))
        frequent = (longer.groupBy("pattern").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
                    .filter((F.round(share("a", total_a), 12) >= F.lit(round(min_share, 12)))
                            | (F.round(share("b", total_b), 12) >= F.lit(round(min_share, 12)))).checkpoint())
        found.append(frequent)
        if frequent.isEmpty():
            break
        # At most 2 / min_share patterns for each set of columns, however many rows there are.
        baskets = longer.join(F.broadcast(frequent.select("pattern")), on="pattern", how="left_semi").checkpoint()
    every = found[0]
    for one in found[1:]:
        every = every.unionByName(one)
    return (every.select(F.array_join("pattern", " & ").alias("pattern"), F.size("pattern").alias("size"),
                         share("a", total_a).alias("support_a"), share("b", total_b).alias("support_b"))
            .withColumn("difference", F.col("support_b") - F.col("support_a"))
            .orderBy(F.desc(F.abs("difference")), "pattern"))
