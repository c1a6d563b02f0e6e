"""Exact ranks and prefix sums without a single-task window.

``Window.partitionBy(label).orderBy(x)`` sends a whole class (or a whole run)
to one task. The helpers here split the order key into buckets that preserve its
order, count per bucket (a small table), turn those counts into offsets, and only
then order rows inside each (group, bucket) pair, which spreads the sort over
many tasks. Results are exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEX_BUCKET_DIGITS = 4


def hex_bucket(hex_col: Column, digits: int = HEX_BUCKET_DIGITS) -> Column:
    """Order-preserving bucket of a lower-case hex string (such as an md5)."""
    return F.substring(hex_col, 1, digits)


def quantiles(value: str, n_buckets: int) -> Column:
    """Aggregate: about evenly spaced quantiles of ``value``, the inner edges of ``n_buckets``."""
    shares = ", ".join(f"{i / n_buckets!r}D" for i in range(1, max(n_buckets, 2)))
    return F.expr(f"percentile_approx(CAST(`{value}` AS DOUBLE), array({shares}), {max(100, 4 * n_buckets)})")


def edge_bucket(value: Column, edges: Column, coarse: Column, step: int) -> Column:
    """Number of ``edges`` below ``value``. ``coarse`` holds every ``step``-th edge and is
    searched first, so about two times ``step`` edges are looked at and not all of them."""
    skipped = F.size(F.filter(coarse, lambda edge: edge < value)) * step
    return skipped + F.size(F.filter(F.slice(edges, skipped + 1, step), lambda edge: edge < value))


def quantile_bucket(df: DataFrame, value: str, n_buckets: int) -> Column:
    """Order-preserving bucket of ``value`` with edges taken from ``df``.

    Wherever the values lie, no bucket gets much more than its share of distinct ones.
    The edges (one number per bucket) are the only values brought to the driver.
    """
    edges = df.agg(quantiles(value, n_buckets)).first()[0] or []
    step = max(1, math.isqrt(n_buckets))

    def constant(numbers: list[float]) -> Column:
        # One literal text: Catalyst folds the split and the cast once, before any row is read.
        texts = F.split(F.lit(",".join(map(repr, numbers))), ",") if numbers else F.array()
        return texts.cast("array<double>")

    return edge_bucket(F.col(value), constant(edges), constant(edges[step - 1::step]), step)


def below_sums(df: DataFrame, by: list[str], value: str, sums: list[str], bucket: Column,
               suffix: str = "_below") -> DataFrame:
    """For rows distinct on ``by + [value]``, add the sums of ``sums`` over rows of
    the same group with a strictly smaller ``value``.

    ``bucket`` must be non-decreasing in ``value``.
    """
    if not by:
        whole = below_sums(df.withColumn("_all", F.lit(0)), ["_all"], value, sums, bucket, suffix)
        return whole.drop("_all")
    tagged = df.withColumn("_bkt", bucket)
    per_bucket = tagged.groupBy(*by, "_bkt").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    w_off = Window.partitionBy(*by).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *by, "_bkt",
        *[F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_o_{c}") for c in sums])
    w_in = Window.partitionBy(*by, "_bkt").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.join(offsets, on=[*by, "_bkt"], how="inner")
    for c in sums:
        out = out.withColumn(f"{c}{suffix}",
                             (F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(w_in), F.lit(0))).cast("long"))
    return out.drop("_bkt", *[f"_o_{c}" for c in sums])
