"""Text helpers: key rendering and declared-length measurement."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "NULL"


def value_text(column: str | Column) -> Column:
    """A value as report text: dates as yyyy-MM-dd, NULL as the word NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))


def key_text(*columns: str | Column) -> Column:
    """Parts of a (possibly composite) key joined with ``|`` for reports."""
    return F.concat_ws("|", *[value_text(c) for c in columns])


def trimmed_length(column: str | Column) -> Column:
    """Characters (code points) after removing trailing spaces; NULL stays NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.length(F.rtrim(c))
