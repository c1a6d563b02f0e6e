"""Class codes for labels.

Numeric labels (0/1, possibly written ``0.0``/``1.0``) pass through. Text labels
are numbered in sorted order from the distinct training labels; a label seen
only outside training fails the job rather than getting a made-up code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_label_codes(train: DataFrame, label: str) -> dict[str, int]:
    """Sorted distinct training labels and their codes (one row per class reaches the driver)."""
    values = sorted(r[0] for r in train.select(F.col(label).cast("string")).distinct().collect() if r[0] is not None)
    return {v: i for i, v in enumerate(values)}


def apply_label_codes(df: DataFrame, label: str, codes: dict[str, int], out: str | None = None) -> DataFrame:
    """Replace text labels by their codes; an unseen label raises an error when evaluated."""
    text = F.col(label).cast("string")
    expr = None
    for value, code in codes.items():
        expr = (F.when(text == F.lit(value), F.lit(code)) if expr is None
                else expr.when(text == F.lit(value), F.lit(code)))
    unseen = F.raise_error(F.concat(F.lit("label not seen in training: "), text))
    coded = F.when(text.isNull(), F.lit(None)).otherwise(expr.otherwise(unseen) if expr is not None else unseen)
    return df.withColumn(out or label, coded.cast("int"))
