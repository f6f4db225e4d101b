"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB in memory with every Parquet table of ``source_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f'CREATE VIEW "{name}" AS SELECT * FROM read_parquet(\'{path}\')')
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalize(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, normalize(rel.fetchall())


def assert_same(df, con, sql: str, name: str = "") -> None:
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    got = spark_rows(df)
    if got != expected:
        have, want = Counter(got), Counter(expected)
        extra = list((have - want).elements())[:5]
        missing = list((want - have).elements())[:5]
        raise AssertionError(f"{name}: {len(got)} rows vs {len(expected)} expected; "
                             f"unexpected {extra}; missing {missing}")
