"""Scalar Column helpers. Each returns a Column built from Spark's own functions,
so it stays inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Badge class codes as published by the forum: 1 gold, 2 silver, 3 bronze.
BADGE_CLASSES = {1: "Gold", 2: "Silver", 3: "Bronze"}


def decode_codes(code: Column, mapping: Mapping[int, str], default: str) -> Column:
    """Map integer codes to labels; anything else, NULL included, becomes ``default``."""
    expr = None
    for k, label in mapping.items():
        expr = (F.when(code == F.lit(k), F.lit(label)) if expr is None
                else expr.when(code == F.lit(k), F.lit(label)))
    return expr.otherwise(F.lit(default))


def decode_badge_class(code: Column) -> Column:
    """Raw badge class code (number or digit text) to Gold, Silver, Bronze or Unknown."""
    return decode_codes(code.try_cast("bigint"), BADGE_CLASSES, "Unknown")


def indicator(pred: Column) -> Column:
    """Boolean to INT 0/1; a NULL predicate gives 0."""
    return F.when(pred, F.lit(1)).otherwise(F.lit(0)).cast("int")


def calendar_year(ts: Column) -> Column:
    """Calendar year as BIGINT."""
    return F.year(ts).cast("bigint")


def year_boundary_diff(start: Column, end: Column) -> Column:
    """Number of year boundaries crossed from ``start`` to ``end`` (31 Dec -> 1 Jan is 1).

    This is the difference of calendar years, not of elapsed whole years.
    NULL when either side is NULL, negative when ``end`` precedes ``start``.
    """
    return (F.year(end) - F.year(start)).cast("bigint")


def floor_bin(x: Column, width: float) -> Column:
    """Round down to a multiple of ``width``; negatives round down too (-0.5 -> -1)."""
    return F.floor(x / F.lit(width)) * F.lit(width)


def within_band(x: Column, limit: float) -> Column:
    """|x| strictly below ``limit``."""
    return F.abs(x) < F.lit(limit)


def safe_log(x: Column) -> Column:
    """Natural log, NULL for NULL, zero or negative input."""
    return F.when(x > 0, F.ln(x))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, NULL when den is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
