"""Dimensions, facts and small aggregates of a star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_dimension(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """SELECT DISTINCT over ``columns``: NULLs compare equal, text compares exactly.

    Spark plans this as a partial aggregate in every task followed by one
    shuffle on all the columns, so repeated rows collapse before they move.
    """
    return df.select(*columns).distinct()


def broadcast_few(df: DataFrame, most: int = 10_000) -> DataFrame:
    """``df``, marked to be sent to every task of a join if it has at most ``most`` rows.

    For join keys with few values: a shuffle would give all rows of a value to one task.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def date_range(df: DataFrame, column: str = "date") -> DataFrame:
    """Exactly one row (min_date, max_date); NULLs when there is no value."""
    return df.agg(F.min(column).alias("min_date"), F.max(column).alias("max_date"))


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing its rows: a session view that re-runs the plan when read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
