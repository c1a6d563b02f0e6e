"""Column expressions for raw text cells: missing-value tokens, decimals, labels, trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "missing", matched exactly (the pandas CSV reader's default
# NA tokens, which the customer exports were written against).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "null", "NULL", "None",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
)

# A finite decimal in plain or exponent notation, nothing around it.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Label spellings accepted for a 0/1 class, with their codes.
LABEL_SPELLINGS = {"0": 0, "1": 1, "0.0": 0, "1.0": 1}

# White space at either end of a string, Unicode-aware (also U+00A0, U+3000, ...).
# Written without lookaround or \s (whose meaning differs between engines), so
# DuckDB accepts the same pattern with the same meaning.
EDGE_SPACE_PATTERN = r"^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$"


def is_missing(cell: Column) -> Column:
    """True when the text cell is null or a missing-value token."""
    return cell.isNull() | cell.isin(*MISSING_TOKENS)


def present(cell: Column) -> Column:
    """The cell's text, or null when it is missing."""
    return F.when(~is_missing(cell), cell)


def parse_decimal(cell: Column) -> Column:
    """Finite double value of a decimal cell; null when missing or unparseable.

    No missing-value token matches the decimal pattern, so tokens need no test here.
    """
    value = F.when(cell.rlike(DECIMAL_PATTERN), cell.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def decimal_invalid(cell: Column) -> Column:
    """True when a present cell does not parse as a finite decimal."""
    return ~is_missing(cell) & parse_decimal(cell).isNull()


def parse_label(cell: Column) -> Column:
    """0/1 class code of a present label cell; null when missing or unrecognised."""
    text = present(cell)
    expr = None
    for spelling, code in LABEL_SPELLINGS.items():
        expr = (F.when(text == spelling, F.lit(code)) if expr is None
                else expr.when(text == spelling, F.lit(code)))
    return expr.cast("int")


def label_invalid(cell: Column) -> Column:
    return ~is_missing(cell) & parse_label(cell).isNull()


def unicode_trim(text: Column) -> Column:
    """Trim Unicode white space at both ends (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(text, EDGE_SPACE_PATTERN, "")
