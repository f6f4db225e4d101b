"""Setting rows aside that break a table's rules, so that the rest can be stored.

Tables are cleaned parents first: a row whose parent was set aside is set aside as well.
Equal rows are counted before anything else, so a row sent a million times is one row here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import trimmed_length


def in_order(columns: Sequence[str]) -> Column:
    """A value that sorts as the columns do one after another: text by code point, NULL last."""
    return F.struct(*[part for name in columns for part in (F.col(name).isNull().alias(f"{name}_is_null"), F.col(name))])


def judge_rows(df: DataFrame, key: Sequence[str], limits: Mapping[str, int] | None = None,
               parents: Mapping[str, tuple[DataFrame, Sequence[str]]] | None = None, unique: bool = True) -> DataFrame:
    """Each distinct row of ``df`` with ``kept`` (rows), ``set_aside`` (rows) and the ``rule`` those break.

    Rules, in turn: ``null_key`` (a part of ``key`` is NULL), ``too_long:COLUMN`` (over its
    limit after trailing blanks), ``orphan:COLUMNS`` (no part is NULL, and the parent has no such key) and ``repeated_key``
    (all rows of a key but the first, sorted by all columns; only if keys must be ``unique``).  ``parents`` maps comma-joined columns to a
    parent and its key, which must be unique there.
    """
    columns = df.columns
    rules = [F.when(reduce(Column.__or__, [F.col(name).isNull() for name in key]), F.lit("null_key"))]
    rules += [F.when(trimmed_length(name) > limit, F.lit(f"too_long:{name}")) for name, limit in (limits or {}).items()]
    rows = (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_rule", F.coalesce(*rules)))
    for number, (names, (parent, parent_key)) in enumerate((parents or {}).items()):
        parts, there = names.split(","), f"_there{number}"
        known = parent.select(*[F.col(name).alias(f"_{there}{i}") for i, name in enumerate(parent_key)], F.lit(True).alias(there))
        same = reduce(Column.__and__, [F.col(name) == F.col(f"_{there}{i}") for i, name in enumerate(parts)])
        present = reduce(Column.__and__, [F.col(name).isNotNull() for name in parts])
        orphan = F.when(present & F.col(there).isNull(), F.lit(f"orphan:{names}"))
        rows = rows.join(known, same, "left").withColumn("_rule", F.coalesce("_rule", orphan)).select(*columns, "_rows", "_rule")
    if not unique:
        return _verdict(rows, columns, F.when(F.col("_rule").isNull(), F.col("_rows")).otherwise(0))
    if set(key) == set(columns):  # a distinct row is then the only one of its key
        return _verdict(rows, columns, F.when(F.col("_rule").isNull(), 1).otherwise(0))
    firsts = (rows.filter("_rule is null").groupBy(*[F.col(name).alias(f"_key_{name}") for name in key])
              .agg(F.min(in_order(columns)).alias("_first")))
    met = rows.join(firsts, reduce(Column.__and__, [F.col(name) == F.col(f"_key_{name}") for name in key]), "left")
    return _verdict(met, columns, F.when(F.col("_rule").isNull() & (in_order(columns) == F.col("_first")), 1).otherwise(0))


def _verdict(rows: DataFrame, columns: Sequence[str], kept: Column) -> DataFrame:
    return (rows.withColumn("kept", kept).withColumn("set_aside", F.col("_rows") - F.col("kept"))
            .withColumn("rule", F.when(F.col("set_aside") > 0, F.coalesce("_rule", F.lit("repeated_key"))))
            .select(*columns, "kept", "set_aside", "rule"))


def quarantined(table_name: str, judged: DataFrame) -> DataFrame:
    """table_name, rule, the row as JSON and how often it was set aside, the same columns for all tables."""
    columns = [name for name in judged.columns if name not in ("kept", "set_aside", "rule")]
    return judged.filter("set_aside > 0").select(
        F.lit(table_name).alias("table_name"), "rule", F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"),
        F.col("set_aside").alias("rows"))


def tally(judged: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, row_count (rows kept) and set_aside for each table."""
    return reduce(DataFrame.union, [
        rows.agg(F.coalesce(F.sum("kept"), F.lit(0)).cast("bigint").alias("row_count"),
                 F.coalesce(F.sum("set_aside"), F.lit(0)).cast("bigint").alias("set_aside"))
        .select(F.lit(name).alias("table_name"), "row_count", "set_aside") for name, rows in judged.items()])
