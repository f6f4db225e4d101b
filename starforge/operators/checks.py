"""Whole-table constraint checks.

Parquet enforces no key, reference or length rule, so each rule becomes a
Spark job that returns the offending values.  Every check groups first and
reports one row per offending value with a count, so a hot value costs one
partially-aggregated group rather than a pile of rows on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import key_text, trimmed_length


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def _all_present(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def orphans(child: DataFrame, parent: DataFrame, columns: Sequence[str],
            parent_columns: Sequence[str]) -> DataFrame:
    """Child key values (all parts present) with no parent row, and the rows carrying each.

    The child is first reduced to distinct key values with counts, so the anti
    join moves one row per value instead of every child row.
    """
    counted = (child.filter(_all_present(columns))
               .groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")))
    parent_keys = parent.select(*[F.col(p).alias(c) for c, p in zip(columns, parent_columns)])
    return counted.join(parent_keys, list(columns), "left_anti")


def _split_by_key(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose key has a NULL part or is on several rows, and all other rows."""
    broken = (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).filter((F.col("_n") > 1) | _any_null(columns))
              .select(*[F.col(c).alias(f"_b_{c}") for c in columns]))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in columns])
    return df.join(broken, same, "left_semi"), df.join(broken, same, "left_anti")


def joined_rows_to_check(left: DataFrame, right: DataFrame, on: str, left_key: str, right_key: str) -> DataFrame:
    """(left_key, right_key) of each row of ``left`` joined with ``right`` whose key can be NULL or repeated.

    For a join that makes far more rows than it reads.  Two of its rows with one key come from two
    rows of ``right`` with one ``right_key``, or else from one row of ``right``, and so from two
    rows of ``left`` with one (``on``, ``left_key``).  Both sides are checked for these,
    and only what breaks there is joined, so a key in the result has all its rows.
    """
    broken_right, sound_right = _split_by_key(right, [right_key])
    broken_left, _ = _split_by_key(left, [on, left_key])
    return (left.join(broken_right, on).select(left_key, right_key)
            .unionByName(broken_left.join(sound_right, on).select(left_key, right_key)))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack same-shaped report frames."""
    return reduce(lambda a, b: a.unionByName(b), frames)


# -- reports over many tables: values are counted as they are, and only the few to report become text ---------

@dataclass(frozen=True)
class Reference:
    """``columns`` of table ``child`` must exist as ``parent_columns`` of ``parent``."""

    child: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


def primary_key_report(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """(table_name, key_value, occurrences) for every NULL or repeated key of every table."""
    return union_all([
        tables[name].groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
        .filter((F.col("occurrences") > 1) | _any_null(cols))
        .select(F.lit(name).alias("table_name"), key_text(*cols).alias("key_value"), "occurrences")
        for name, cols in keys.items()])


def foreign_key_report(tables: Mapping[str, DataFrame], references: Sequence[Reference]) -> DataFrame:
    """(table_name, column_name, key_value, rows) for child values with no parent row.

    Child values with a NULL part pass.
    """
    return union_all([
        orphans(tables[ref.child], tables[ref.parent], ref.columns, ref.parent_columns)
        .select(F.lit(ref.child).alias("table_name"), F.lit(",".join(ref.columns)).alias("column_name"),
                key_text(*ref.columns).alias("key_value"), "rows")
        for ref in references])


def length_report(tables: Mapping[str, DataFrame], limits: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """(table_name, column_name, value, length, occurrences) for values over their limit."""
    frames = []
    for name, columns in limits.items():
        if not columns:
            continue
        long = {c: trimmed_length(F.col(c).cast("string")) > n for c, n in columns.items()}
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                                   over.alias("_long")) for c, over in long.items()])
        frames.append(tables[name].filter(reduce(lambda a, b: a | b, long.values()))
                      .select(F.lit(name).alias("table_name"), F.explode(cells).alias("r"))
                      .select("table_name", "r.*").filter("_long"))
    return (union_all(frames).groupBy("table_name", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select("table_name", "column_name", "value", trimmed_length("value").cast("int").alias("length"),
                    F.col("occurrences").cast("bigint").alias("occurrences")))
