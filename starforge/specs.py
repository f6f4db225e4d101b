"""Declared table layouts: columns and types, keys, references, limits.

A ``TableSpec`` is the Spark-side stand-in for a ``CREATE TABLE`` statement.
Parquet cannot enforce keys or lengths, so the specs drive the whole-table
checks in ``starforge.operators.checks`` instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    """``columns`` of the child reference ``parent_columns`` of ``parent``."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Simple type names used by the table declarations.
_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def schema(ddl: str) -> T.StructType:
    """Build a StructType from ``name type, name type`` with simple type names."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name.lower()], True))
    return T.StructType(fields)


def fk(columns: str, parent: str, parent_columns: str | None = None) -> ForeignKey:
    cols = tuple(c.strip() for c in columns.split(","))
    pcols = tuple(c.strip() for c in (parent_columns or columns).split(","))
    return ForeignKey(cols, parent, pcols)
