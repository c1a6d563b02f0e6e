"""Data-quality views of the customer exports: row audit, column profile, overlap
between exports and distribution drift between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorekit.functions.cells import (decimal_invalid, is_missing, label_invalid, parse_decimal,
                                      parse_label)
from scorekit.sources.churn import SOURCE_COL, ChurnColumns, typed_lines


def row_audit(stacked: DataFrame, roles: ChurnColumns, test_share: float = 0.2) -> DataFrame:
    """Lines read, invalid, unlabelled and kept per source and overall, with the
    train/test sizes of the stratified split on the overall row."""
    typed = typed_lines(stacked, roles)
    invalid = F.col("invalid_column").isNotNull()
    per = typed.groupBy(SOURCE_COL).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(invalid).alias("rows_invalid"),
        F.count_if(~invalid & F.col(roles.label).isNull()).alias("rows_unlabelled"),
        F.count_if(~invalid & F.col(roles.label).isNotNull()).alias("rows_kept"))
    counts = ["rows_read", "rows_invalid", "rows_unlabelled", "rows_kept"]
    total = per.agg(*[F.sum(c).cast("long").alias(c) for c in counts])
    n_test = F.ceil(F.round(F.col("rows_kept") * F.lit(test_share), 9)).cast("long")
    overall = total.select(F.lit("all").alias("scope"), *counts,
                           (F.col("rows_kept") - n_test).alias("rows_train"), n_test.alias("rows_test"))
    sources = per.select(F.col(SOURCE_COL).alias("scope"), *[F.col(c).cast("long") for c in counts],
                         F.lit(None).cast("long").alias("rows_train"), F.lit(None).cast("long").alias("rows_test"))
    return sources.unionByName(overall)


def column_profile(frames: dict[str, DataFrame], roles: ChurnColumns) -> DataFrame:
    """Per source and column: lines, missing, unparseable and distinct counts and the
    numeric range and mean, over every line as exported."""
    parts = []
    for name, df in frames.items():
        cols = df.columns
        numeric = set(roles.numeric(cols))
        items = []
        for c in cols:
            raw = F.col(c)
            if c == roles.label:
                val, missing, bad, text = parse_label(raw).cast("double"), is_missing(raw), label_invalid(raw), F.lit(None).cast("string")
            elif c in numeric:
                val, missing, bad, text = parse_decimal(raw), is_missing(raw), decimal_invalid(raw), F.lit(None).cast("string")
            elif c in roles.categorical or dict(df.dtypes)[c] == "string":
                val, missing, bad, text = F.lit(None).cast("double"), is_missing(raw), F.lit(False), F.when(~is_missing(raw), raw)
            else:
                val, missing, bad, text = raw.cast("double"), raw.isNull(), F.lit(False), raw.cast("string")
            items.append(F.struct(F.lit(c).alias("column_name"), val.alias("v"), missing.alias("m"),
                                  bad.alias("b"), text.alias("t")))
        parts.append(df.select(F.lit(name).alias(SOURCE_COL), F.explode(F.array(*items)).alias("_c"))
                     .select(SOURCE_COL, "_c.*"))
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    return cells.groupBy(SOURCE_COL, "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("m").alias("n_missing"),
        F.count_if("b").alias("n_invalid"),
        # Whole-number ids are told apart as text: doubles merge those above 2^53.
        (F.count_distinct(F.when(F.col("t").isNull(), F.col("v"))) + F.count_distinct("t")).cast("long").alias("n_distinct"),
        F.min("v").alias("min"), F.max("v").alias("max"), F.avg("v").alias("mean"))


def _one_line_per_customer(valid: DataFrame, cols: list[str], key: str) -> DataFrame:
    """A file's lines for one customer are identical: keep one (copies collapse map-side)."""
    return valid.groupBy(SOURCE_COL, key).agg(*[F.first(c).alias(c) for c in cols])


def source_overlap(valid: DataFrame, frames: dict[str, DataFrame], roles: ChurnColumns,
                   first: str, second: str) -> DataFrame:
    """Customers with valid lines in both exports, the columns whose parsed values
    differ (missing equals missing) and each file's label."""
    shared = [c for c in frames[first].columns if c in frames[second].columns and c != roles.key]
    per = _one_line_per_customer(valid, shared, roles.key)
    a = per.filter(F.col(SOURCE_COL) == first).select(roles.key, *[F.col(c).alias(f"a_{c}") for c in shared])
    b = per.filter(F.col(SOURCE_COL) == second).select(roles.key, *[F.col(c).alias(f"b_{c}") for c in shared])
    both = a.join(b, on=roles.key, how="inner")
    diffs = F.array(*[F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in sorted(shared)])
    return both.select(roles.key, F.array_compact(diffs).alias("differing"),
                       F.col(f"a_{roles.label}").alias("label_a"), F.col(f"b_{roles.label}").alias("label_b"))


def split_drift(valid: DataFrame, roles: ChurnColumns, first: str, second: str) -> DataFrame:
    """Per feature: means (numeric) or total variation distance (categorical, missing
    as its own category) between two exports, and the churn rate of each."""
    cols = [c for c in valid.columns if c != SOURCE_COL]
    numeric = roles.numeric(cols)
    src = F.col(SOURCE_COL)
    means = valid.groupBy().agg(*[
        F.avg(F.when(src == s, F.col(c))).alias(f"{tag}_{c}")
        for c in numeric + [roles.label] for s, tag in ((first, "a"), (second, "b"))])
    rows = [F.struct(F.lit(c).alias("feature"), F.lit("numeric").alias("kind"),
                     F.col(f"a_{c}").alias("value_a"), F.col(f"b_{c}").alias("value_b"),
                     F.abs(F.col(f"a_{c}") - F.col(f"b_{c}")).alias("distance")) for c in numeric]
    rows.append(F.struct(F.lit(roles.label).alias("feature"), F.lit("label").alias("kind"),
                         F.col(f"a_{roles.label}").alias("value_a"), F.col(f"b_{roles.label}").alias("value_b"),
                         F.abs(F.col(f"a_{roles.label}") - F.col(f"b_{roles.label}")).alias("distance")))
    numeric_rows = means.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")

    cats = list(roles.categorical)
    cells = valid.select(SOURCE_COL, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in cats])).alias("_c")
    ).select(SOURCE_COL, "_c.feature", "_c.value")
    counts = cells.groupBy("feature", "value").agg(
        F.count_if(src == first).alias("na"), F.count_if(src == second).alias("nb"))
    # Every line has one value (or a missing one) per feature, so a file's line
    # count is the sum of its counts over that feature's categories.
    per_feature = Window.partitionBy("feature")
    shares = counts.withColumn("ta", F.sum("na").over(per_feature)).withColumn("tb", F.sum("nb").over(per_feature))
    tvd = shares.groupBy("feature").agg(
        (F.sum(F.abs(F.try_divide(F.col("na"), F.col("ta")) - F.try_divide(F.col("nb"), F.col("tb")))) / 2.0
         ).alias("distance"))
    cat_rows = tvd.select("feature", F.lit("categorical").alias("kind"), F.lit(None).cast("double").alias("value_a"),
                          F.lit(None).cast("double").alias("value_b"), "distance")
    return numeric_rows.unionByName(cat_rows)
