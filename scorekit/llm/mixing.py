"""A training order that mixes sources by flattened shares.

Each source's share of the tokens is raised to an exponent between 0 (all alike) and 1 (as
they are). The exponent is bisected until the mix has the wanted entropy, and raised again if
a small source would repeat too often. The mix is then laid out in blocks of a fixed token
budget. A source enters block by block in the order of a random permutation, and with a new
permutation each time it starts over, so every block holds all sources in their weights.

Permutations are orders of seeded hashes, so the same input gives the same order on any
cluster. Running token counts come from sums per hash range: no source is sorted in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorekit.llm.tables import materialise

ENTROPY_SHARE = 0.95
MAX_REPEATS = 4.0
BLOCK_TOKENS = 1_000_000
HASH_RANGES = 1024
#: Each pass over the sources tries 15 exponents at once, as much as four bisection steps.
_PARTS, _PASSES = 16, 6


def word_count(text) -> F.Column:
    """Words between white space; 0 for null and blank texts."""
    words = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^ \t-\r]+"))
    return words.cast("long")


def source_weights(tokens: DataFrame, entropy_share: float = ENTROPY_SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``tokens(source, tokens)`` with ``exponent``, ``weight`` and ``repeats``.

    ``entropy_share`` is the wanted entropy as a share of the highest possible, that of equal
    weights; a mix that has it already keeps its shares. ``repeats`` is how often a source is
    read when the least repeated one is read once.
    """
    sources = materialise(tokens.where("tokens > 0"), "sources")
    whole = sources.agg(F.sum("tokens").alias("total"), F.count("*").alias("n"), F.max("tokens").alias("largest"),
                        F.min("tokens").alias("smallest")).first()
    if not whole["n"]:
        return sources.select("*", F.lit(1.0).alias("exponent"), F.lit(1.0).alias("weight"), F.lit(1.0).alias("repeats"))
    share = F.col("tokens") / F.lit(float(whole["total"]))

    def entropies(exponents: list[float]) -> list[float]:
        sums = []
        for exponent in exponents:
            power = F.pow(share, F.lit(exponent))
            sums += [F.sum(power), F.sum(power * F.log(power))]
        found = sources.agg(*(s.alias(str(k)) for k, s in enumerate(sums))).first()
        return [math.log(total) - weighted / total for total, weighted in zip(found[::2], found[1::2])]

    wanted, low, high = entropy_share * math.log(whole["n"]), 0.0, 1.0
    if entropies([1.0])[0] < wanted:
        for _ in range(_PASSES):
            middles = [low + (high - low) * k / _PARTS for k in range(1, _PARTS)]
            flat = sum(found >= wanted for found in entropies(middles))
            low, high = [low, *middles][flat], [*middles, high][flat]
    # The smallest source is read (largest / smallest) ^ (1 - exponent) times as often as the largest.
    spread = math.log(whole["largest"] / whole["smallest"])
    exponent = max(high, 1 - math.log(max_repeats) / spread) if spread else high
    scale = sources.agg(F.sum(F.pow(share, F.lit(exponent)))).first()[0]
    return sources.select(
        "*", F.lit(exponent).alias("exponent"), (F.pow(share, F.lit(exponent)) / scale).alias("weight"),
        F.pow(F.lit(float(whole["largest"])) / F.col("tokens"), F.lit(1 - exponent)).alias("repeats"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                entropy_share: float = ENTROPY_SHARE, max_repeats: float = MAX_REPEATS, block_tokens: int = BLOCK_TOKENS,
                seed: int = 0) -> DataFrame:
    """The mixed order: one row each time a document is read.

    Columns: the id, ``source``, ``n_tokens`` (words), ``pass`` (1 for the first reading),
    ``block`` and ``position`` in the block, both from 0. Every document is read at least
    once. Documents without a source form one of their own; those without words are read once,
    in block 0. Rows that repeat an id are separate documents.
    """
    counted = materialise(
        docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
                    word_count(F.col(text_column)).alias("n_tokens"))
        .withColumn("row", F.monotonically_increasing_id()), "counted")
    weights = source_weights(counted.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), entropy_share, max_repeats)
    weights = materialise(weights, "weights")
    budget = weights.agg(F.sum(F.col("tokens") * F.col("repeats"))).first()[0] or 0.0
    blocks = max(1, math.ceil(budget / block_tokens))

    spin = F.xxhash64(F.lit(seed), F.col("id"), F.col("row"), F.col("pass"))
    readings = (
        counted.join(weights.select(F.col("source").alias("known"), "tokens", "repeats"), F.col("source").eqNullSafe(F.col("known")), "left")
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.when(F.col("n_tokens") > 0, F.ceil("repeats")).otherwise(1).cast("int"))))
        .withColumn("spin", spin).withColumn("range", F.pmod("spin", F.lit(HASH_RANGES)).cast("int"))
        .select("id", "row", "source", "n_tokens", "tokens", "repeats", "pass", "spin", "range")
    )
    place = ["source", "pass", "range"]
    sums = readings.groupBy(*place).agg(F.sum("n_tokens").alias("in_range"))
    before_range = F.sum("in_range").over(Window.partitionBy("source").orderBy("pass", "range")) - F.col("in_range")
    sums = sums.select(F.col("source").alias("known"), F.col("pass").alias("known_pass"), F.col("range").alias("known_range"),
                       before_range.alias("before_range"))
    inside = Window.partitionBy(*place).orderBy("spin", "row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before_range") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    allotted = F.col("tokens") * F.col("repeats")
    laid_out = (
        readings.join(sums, F.col("source").eqNullSafe(F.col("known")) & (F.col("pass") == F.col("known_pass"))
                      & (F.col("range") == F.col("known_range")))
        .withColumn("start", start)
        .where((F.col("pass") == 1) | (F.col("start") < allotted))
        .withColumn("block", F.when(F.col("n_tokens") > 0, F.least(F.floor(F.col("start") / allotted * blocks), F.lit(blocks - 1)))
                    .otherwise(0).cast("long"))
    )
    position = F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64("spin"), "row", "pass")) - 1
    return laid_out.select(F.col("id").alias(id_column), "source", "n_tokens", "pass", "block", position.cast("long").alias("position"))
