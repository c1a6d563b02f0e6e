"""Exact-size, class-proportional splits and cross-validation folds.

Sizes follow the usual stratified holdout rule: ``n_test = ceil(share * n)``, the
training lines are shared among classes by largest remainder (ties to the lower
class) and the rest of each class is held out. Which lines of a class are held
out is decided by a seeded md5 of the line's key, so the assignment repeats for
the same seed and does not depend on partitioning or input order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorekit.operators.ranking import hex_bucket


def number_copies(df: DataFrame, key: list[str], copy_col: str = "copy") -> DataFrame:
    """Number identical lines 1, 2, ... within ``key``.

    Identical lines are grouped and counted first, so a key with millions of
    copies is one row until the final explode; nothing collects a whole key.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in cols if c not in key])
    start = F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (grouped.withColumn("_start", start)
            .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
            .withColumn(copy_col, (F.col("_start") + F.col("_i")).cast("int"))
            .drop("_n", "_start", "_i"))


def quota_counts(class_counts: dict[int, int], share: float) -> dict[int, tuple[int, int]]:
    """Per class ``(kept, held_out)`` for a holdout of ``share``.

    ``n_held = ceil(share * n)``; class c keeps ``floor(n_keep * n_c / n)`` lines and
    the classes with the largest remainders (lower class first on ties) keep one
    more until the kept lines add up to ``n_keep``.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {}
    small = [c for c, k in class_counts.items() if k < 2]
    if small:
        raise ValueError(f"classes {small} have fewer than two lines; cannot stratify")
    n_held = math.ceil(round(share * n, 9))
    keep = class_shares(class_counts, n - n_held)
    return {c: (keep[c], class_counts[c] - keep[c]) for c in class_counts}


def class_shares(class_counts: dict[int, int], lines: int) -> dict[int, int]:
    """``lines`` lines shared out in proportion to the classes, by largest remainder (lower class first on ties)."""
    n = sum(class_counts.values())
    shares = {c: (lines * k) // n for c, k in class_counts.items()}
    short = lines - sum(shares.values())
    by_remainder = sorted(class_counts, key=lambda c: (-((lines * class_counts[c]) % n), c))
    for c in by_remainder[:short]:
        shares[c] += 1
    return shares


def seeded_hash(key: list[str], seed: int, salt: str):
    parts = [F.lit(str(seed)), F.lit(salt)] + [F.col(c).cast("string") for c in key]
    return F.md5(F.concat_ws(":", *parts))


def _ranked_by_hash(df: DataFrame, label: str, key: list[str], seed: int, salt: str):
    """Rows with a 0-based rank inside their class in seeded-hash order, and the class sizes.

    The per-(class, hash-bucket) counts are computed once and checkpointed; the
    class sizes (one number per class) are summed from them, so the input is
    scanned once for the counts and once for the ranks.
    """
    tagged = df.withColumn("_h", seeded_hash(key, seed, salt)).withColumn("_bkt", hex_bucket(F.col("_h")))
    counts = tagged.groupBy(label, "_bkt").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    sizes = {r[0]: r[1] for r in counts.groupBy(label).agg(F.sum("_n")).collect()}
    w_off = Window.partitionBy(label).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    w_in = Window.partitionBy(label, "_bkt").orderBy("_h", *key)
    ranked = (tagged.join(offsets, on=[label, "_bkt"], how="inner")
              .withColumn("_r", F.col("_off") + F.row_number().over(w_in) - 1)
              .drop("_bkt", "_off", "_h"))
    return ranked, sizes


def _per_class(label: str, values: dict[int, int]):
    expr = None
    for c, v in values.items():
        cond = F.col(label) == F.lit(c)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr


def stratified_assign(df: DataFrame, label: str, key: list[str], share: float, seed: int,
                      salt: str, kept_name: str, held_name: str, split_col: str = "split") -> DataFrame:
    """Add ``split_col``: ``held_name`` for each class's held-out quota, else ``kept_name``.

    Only the class sizes (one row per class) are brought to the driver.
    """
    ranked, sizes = _ranked_by_hash(df, label, key, seed, salt)
    held = _per_class(label, {c: n_held for c, (_, n_held) in quota_counts(sizes, share).items()})
    return (ranked.withColumn(split_col, F.when(F.col("_r") < held, F.lit(held_name)).otherwise(F.lit(kept_name)))
            .drop("_r"))


def stratified_folds(df: DataFrame, label: str, key: list[str], k: int, seed: int,
                     salt: str = "folds", fold_col: str = "fold") -> DataFrame:
    """Fold = 0-based position in (label, seeded shuffle) order, modulo ``k``."""
    ranked, sizes = _ranked_by_hash(df, label, key, seed, salt)
    offsets, running = {}, 0
    for c in sorted(sizes):
        offsets[c] = running
        running += sizes[c]
    return (ranked.withColumn(fold_col, F.pmod(_per_class(label, offsets) + F.col("_r"), F.lit(k)).cast("int"))
            .drop("_r"))


def nested_samples(df: DataFrame, label: str, key: list[str], parts: list[int], seed: int,
                   salt: str = "samples", sample_col: str = "sample") -> DataFrame:
    """Class-proportional samples of 1/part of the rows, rounded up, for falling ``parts``.

    ``sample_col`` is the index of the first sample a row is in; it is in all later ones too. Rows
    outside every sample have none.
    """
    ranked, sizes = _ranked_by_hash(df, label, key, seed, salt)
    total, quota, first = sum(sizes.values()), dict.fromkeys(sizes, 0), []
    for index, part in enumerate(parts if sizes else []):
        # With three or more classes a larger sample could owe a class one row less than before.
        quota = {c: max(quota[c], n) for c, n in class_shares(sizes, -(-total // part)).items()}
        first.append(F.when(F.col("_r") < _per_class(label, quota), F.lit(index)))
    return ranked.withColumn(sample_col, F.coalesce(*first, F.lit(None).cast("int"))).drop("_r")


def group_folds(df: DataFrame, label: str, group: str, k: int, seed: int,
                salt: str = "groups", fold_col: str = "fold") -> DataFrame:
    """Deal whole groups of rows to ``k`` folds, so that no group is on both sides of a fit.

    Groups are dealt in turn like cards, those with rows of class 0 only, of class 1 only and of
    both each by themselves and in order of size. So neighbours in the deal are about equally
    large, and the folds hold about equally many rows of each class. Equal groups stand in a
    seeded shuffle. Rows without a group form one group.
    """
    zeros, ones = F.col("_zeros"), F.col("_ones")
    groups = (df.groupBy(group).agg(F.count_if(F.col(label) == 0).alias("_zeros"), F.count_if(F.col(label) == 1).alias("_ones"))
              .withColumn("_kind", F.when(ones == 0, 0).when(zeros == 0, 1).otherwise(2))
              # Back and forth: the first group with one more row of class 0 is like the last one before it.
              .withColumn("_turn", F.when(zeros % 2 == 0, ones).otherwise(-ones))
              .withColumn("_h", seeded_hash([group], seed, salt)).withColumn("_bkt", hex_bucket(F.col("_h"))).checkpoint())
    place = ["_kind", "_zeros", "_turn", "_bkt"]
    before = Window.partitionBy("_kind").orderBy(*place[1:]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (groups.groupBy(*place).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    within = F.row_number().over(Window.partitionBy(*place).orderBy("_h", group))
    dealt = groups.join(offsets, on=place).select(
        F.col(group).alias("_group"), F.pmod(F.col("_off") + within - 1, F.lit(k)).cast("int").alias(fold_col))
    return df.join(dealt, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
