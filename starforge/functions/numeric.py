"""Reading numbers out of text readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _trimmed(column: str | Column) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return F.trim(c)


def decimal_or_null(column: str | Column) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    t = _trimmed(column)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def is_trace(column: str | Column) -> Column:
    """True for a trace reading, written ``T`` (either case)."""
    return F.upper(_trimmed(column)) == F.lit("T")


def precipitation_amount(column: str | Column) -> Column:
    """Inches of precipitation: a trace counts as 0, non-numbers are NULL."""
    return F.when(is_trace(column), F.lit(0.0)).otherwise(decimal_or_null(column))


def precipitation_class(column: str | Column) -> Column:
    """'trace', 'dry' (a number equal to 0), 'wet' (above 0) or 'unknown'."""
    amount = decimal_or_null(column)
    return (F.when(is_trace(column), F.lit("trace"))
            .when(amount == 0, F.lit("dry"))
            .when(amount > 0, F.lit("wet"))
            .otherwise(F.lit("unknown")))


def floor_band(column: str | Column, width: int) -> Column:
    """The largest multiple of ``width`` not above the value (59 -> 50, -3 -> -10)."""
    c = F.col(column) if isinstance(column, str) else column
    return (F.floor(c / F.lit(width)) * F.lit(width)).cast("bigint")
