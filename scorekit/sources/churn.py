"""Customer exports: stack, type, validate.

Each export arrives with every cell as text and its own column order. Columns are
matched by name, never by position. Typing maps missing-value tokens to null,
parses numeric cells as finite decimals and the label as 0/1, and sends a line
with any unparseable cell to quarantine instead of guessing a value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions.cells import is_missing, parse_decimal, parse_label, present

SOURCE_COL = "source"


@dataclass(frozen=True)
class ChurnColumns:
    """Column roles of a customer table.

    Everything that is not the label, an excluded column or a listed categorical
    is a numeric feature, in input order.
    """

    label: str = "churn"
    key: str = "customer_id"
    categorical: tuple[str, ...] = ("gender", "subscription_type", "contract_length")
    excluded: tuple[str, ...] = field(default=("customer_id", SOURCE_COL))

    def numeric(self, columns: list[str]) -> list[str]:
        skip = {self.label, *self.excluded, *self.categorical}
        return [c for c in columns if c not in skip]

    def check(self, columns: list[str], where: str) -> None:
        if self.label not in columns:
            raise ValueError(f"{where}: label column {self.label!r} is missing")
        missing = [c for c in self.categorical if c not in columns]
        if missing:
            raise ValueError(f"{where}: categorical columns {missing} are missing")


DEFAULT_COLUMNS = ChurnColumns()


def union_sources(frames: dict[str, DataFrame], roles: ChurnColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Stack exports by column name, tagging each line with its source.

    Columns follow the first export's order, then columns only later exports have,
    then ``source``. A column an export lacks is null on its lines.
    """
    if not frames:
        raise ValueError("no customer exports given")
    for name, df in frames.items():
        if roles.label not in df.columns:
            raise ValueError(f"{name}: label column {roles.label!r} is missing")
    order: list[str] = []
    for df in frames.values():
        order += [c for c in df.columns if c not in order]
    stacked = None
    for name, df in frames.items():
        tagged = df.withColumn(SOURCE_COL, F.lit(name))
        stacked = tagged if stacked is None else stacked.unionByName(tagged, allowMissingColumns=True)
    return stacked.select(*order, SOURCE_COL)


def value_columns(stacked: DataFrame, roles: ChurnColumns = DEFAULT_COLUMNS) -> list[str]:
    """Data columns of a stacked table, in order, without ``source``."""
    return [c for c in stacked.columns if c != SOURCE_COL]


def typed_lines(stacked: DataFrame, roles: ChurnColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Every stacked line, typed, with ``invalid_column`` naming its first bad cell.

    Columns: source, the data columns in stacked order (numeric as DOUBLE,
    categoricals as exact text or null, label as INT), invalid_column. Cells are
    parsed once; validity is then read off the parsed value and the raw text.
    """
    cols = value_columns(stacked, roles)
    roles.check(cols, "customer table")
    numeric = roles.numeric(cols)
    checked = numeric + [roles.label]
    parsed = stacked.select(
        "*",
        *[parse_decimal(F.col(c)).alias(f"_v_{c}") for c in numeric],
        parse_label(F.col(roles.label)).alias(f"_v_{roles.label}"),
        *[is_missing(F.col(c)).alias(f"_m_{c}") for c in checked])
    invalid = None
    for c in checked:
        bad = ~F.col(f"_m_{c}") & F.col(f"_v_{c}").isNull()
        invalid = F.when(bad, F.lit(c)) if invalid is None else invalid.when(bad, F.lit(c))
    out = [F.col(SOURCE_COL)]
    for c in cols:
        if c in checked:
            out.append(F.col(f"_v_{c}").alias(c))
        elif c in roles.categorical:
            out.append(present(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    out.append(invalid.alias("invalid_column"))
    return parsed.select(*out)


def load_sources(frames: dict[str, DataFrame], roles: ChurnColumns = DEFAULT_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Typed valid lines and the quarantine of invalid ones.

    Returns ``(valid, quarantine)``; quarantine has source, the key and the first
    offending column.
    """
    typed = typed_lines(union_sources(frames, roles), roles)
    valid = typed.filter(F.col("invalid_column").isNull()).drop("invalid_column")
    quarantine = typed.filter(F.col("invalid_column").isNotNull()).select(
        SOURCE_COL, roles.key, F.col("invalid_column").alias("column_name"))
    return valid, quarantine


def labelled_rows(valid: DataFrame, roles: ChurnColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Valid lines whose label is present."""
    if roles.label not in valid.columns:
        raise ValueError(f"label column {roles.label!r} is missing")
    return valid.filter(F.col(roles.label).isNotNull())
