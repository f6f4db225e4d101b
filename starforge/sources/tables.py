"""Table scans and schema conformance.

``read_table`` reads one Parquet table and keeps only the columns a job asks
for, so the scan's ReadSchema stays narrow.  ``conform`` fits rows to a
declared layout by column name (never by position) and type.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.specs import TableSpec

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Scan ``<source_dir>/<name>.parquet``, optionally projecting ``columns``."""
    df = spark.read.parquet(table_path(source_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def cast_column(column: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast with warehouse rules: fractions become whole numbers by rounding
    half away from zero (2.5 -> 3, -2.5 -> -3); timestamps become dates by
    their calendar day."""
    if isinstance(target, _INTEGRAL) and isinstance(source, _FRACTIONAL):
        return F.round(column, 0).cast(target)
    if isinstance(target, T.DateType) and isinstance(source, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(column)
    if source == target:
        return column
    return column.cast(target)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fit ``df`` to ``spec``: the declared columns in declared order and types.

    Columns are bound by name; a declared column the input lacks becomes NULL,
    and extra input columns are dropped.  No row is added or removed.
    """
    available = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for target in spec.schema.fields:
        source = available.get(target.name.lower())
        if source is None:
            out.append(F.lit(None).cast(target.dataType).alias(target.name))
        else:
            out.append(cast_column(F.col(source.name), source.dataType,
                                   target.dataType).alias(target.name))
    return df.select(*out)
