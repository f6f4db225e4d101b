"""Row changes expressed as table transformations.

Parquet files cannot be updated in place, so INSERT, UPDATE and DELETE each
produce the next version of a table as a new DataFrame; the table store then
writes it to a fresh folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import next_key


def append_values(target: DataFrame, key: str, values: Sequence[Mapping[str, object]]) -> DataFrame:
    """INSERT ... VALUES under generated keys: the new rows get ``max(key)+1``, ``+2``, ...

    The next key is computed by Spark from the table itself, so the literal rows
    are joined to a one-row aggregate rather than numbered on the driver.
    """
    spark = target.sparkSession
    others = [f for f in target.schema.fields if f.name != key]
    literal = spark.createDataFrame(
        [tuple([i] + [v.get(f.name) for f in others]) for i, v in enumerate(values)],
        ", ".join([f"_row_index int"] + [f"`{f.name}` {f.dataType.simpleString()}" for f in others]))
    start = next_key(target, key).withColumnRenamed(key, "_next")
    key_type = target.schema[key].dataType
    new_rows = literal.crossJoin(start).select(
        (F.col("_next") + F.col("_row_index")).cast(key_type).alias(key), *[f.name for f in others])
    return target.unionByName(new_rows.select(*target.columns))


def update_where(df: DataFrame, condition: Column, values: Mapping[str, Column | object]) -> DataFrame:
    """UPDATE ... SET ... WHERE: rows where ``condition`` is true take ``values``.

    A NULL condition counts as false, so such rows stay unchanged.
    """
    hit = F.coalesce(condition, F.lit(False))
    changes = {}
    for name, value in values.items():
        new = value if isinstance(value, Column) else F.lit(value)
        changes[name] = F.when(hit, new.cast(df.schema[name].dataType)).otherwise(F.col(name))
    return df.withColumns(changes)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """DELETE ... WHERE: drop rows where ``condition`` is true; NULL keeps the row."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def current_rows(df: DataFrame, end_column: str, year: int = 2100) -> DataFrame:
    """Rows whose end date falls in ``year`` (the open-ended sentinel year).

    Written as a half-open date range rather than ``year(end) = y`` so the
    predicate pushes down to the Parquet scan as min/max filters.
    """
    c = F.col(end_column)
    return df.filter((c >= F.lit(date(year, 1, 1))) & (c < F.lit(date(year + 1, 1, 1))))


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Deal the rows out by ``columns`` to as many tasks as a shuffle has, however small they are.

    For rows that the next step multiplies: Spark would merge them into a few tasks by their size before it.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def deal_out(df: DataFrame, *columns: str, each: int = 250_000) -> DataFrame:
    """Deal a stored table out by ``columns`` to tasks of about ``each`` rows, so a task's memory doesn't grow with the table.

    For a table whose next steps sort or group every row: Spark would merge them into as many tasks as there are cores.
    The rows are counted first, which reads no column.  Up to ``each`` rows are left as they are.
    """
    tasks = -(-df.count() // each)
    return df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *columns) if tasks > 1 else df
