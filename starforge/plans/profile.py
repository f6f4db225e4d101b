"""Which columns of the source tables could be declared required or unique."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.checks import union_all
from starforge.sources.tables import read_table

#: The source tables of the HR and the reviews warehouse.
SOURCES = ["proj_stg", "business", "reviewer", "review", "tip", "checkin", "covid", "precipitation", "temperature"]
#: Longer texts are compared by their SHA-256, so that they needn't move.
LONG_TEXT = 64


def value_identity(name: str, kind: T.DataType) -> Column:
    """A text that two values share only if they are equal; 0.0 equals -0.0 and NaN equals NaN."""
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return F.when(F.col(name) == 0, F.lit("0.0")).otherwise(F.col(name).cast("string"))
    text = F.col(name).cast("string")
    if isinstance(kind, T.StringType):
        return F.when(F.length(text) <= LONG_TEXT, F.concat(F.lit("="), text)).otherwise(F.sha2(text, 256))
    return text


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, column_name, rows, nulls, distinct_values and repeated_rows for every column, all exact.

    Each table is scanned once, as (column, value) pairs.  These are counted by value, then by column, both times
    within each task first, so a column with a single value costs a row for each task.  ``repeated_rows`` are
    the rows whose value occurs in more than one.
    """
    cells, names = [], []
    for table, df in tables.items():
        pairs = F.array(*[F.struct(F.lit(field.name).alias("column_name"), value_identity(field.name, field.dataType).alias("value"))
                          for field in df.schema.fields])
        cells.append(df.select(F.lit(table).alias("table_name"), F.explode(pairs).alias("_cell")).select("table_name", "_cell.*"))
        names += [(table, name) for name in df.columns]
    counted = union_all(cells).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known, rows = F.col("value").isNotNull(), F.col("n")
    found = counted.groupBy("table_name", "column_name").agg(
        F.sum(rows).alias("rows"), F.sum(F.when(~known, rows)).alias("nulls"), F.count("value").alias("distinct_values"),
        F.sum(F.when(known & (rows > 1), rows)).alias("repeated_rows"))
    columns = next(iter(tables.values())).sparkSession.createDataFrame(names, "table_name string, column_name string")
    return (columns.join(found, ["table_name", "column_name"], "left")  # tables without rows have columns as well
            .na.fill(0, ["rows", "nulls", "distinct_values", "repeated_rows"]))


def column_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profile of every column of the source tables."""
    return column_profile({name: read_table(spark, source_dir, name) for name in SOURCES})
