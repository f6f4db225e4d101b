"""Helpers that the text operators share.

Operators first reduce documents to small frames (ids, hashes, counts) and
decide on those.  Only when the decision is made do texts move, once, to meet it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import checkpoint_root

#: Rows whose results a task holds before it passes them on.
ROWS_AT_ONCE = 512
WORD = r"[^\x20\x09-\x0D]+"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Costly steps then run once, and a lost executor costs a read, not a rerun.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def text_key(name: str = "text") -> Column:
    """A hash that tells apart rows which repeat a doc_id with another text."""
    return F.xxhash64(text_or_empty(name))


def map_rows(df: DataFrame, function: Callable, schema: str, done: Callable | None = None) -> DataFrame:
    """Apply ``function(*columns) -> lists`` to each Arrow batch of ``df``.

    ``function`` gets one Arrow array for each column and returns one list or
    array for each column of ``schema``.  ``done()`` ends each task, to free what
    the function remembers: Spark keeps Python workers for later tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for whole in batches:
                for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                    batch = whole.slice(at, ROWS_AT_ONCE)
                    columns = function(*batch.columns)
                    arrays = [pa.array(values, type=kind) for values, kind in zip(columns, kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(arrays, names=names)
        finally:
            if done:
                done()

    target = df.sparkSession.createDataFrame([], schema).schema
    names = target.names
    from pyspark.sql.pandas.types import to_arrow_type
    kinds = [to_arrow_type(field.dataType) for field in target.fields]
    return df.mapInArrow(run, schema)


def keep_copies(documents: DataFrame, decisions: DataFrame, combine: Callable = F.sum) -> DataFrame:
    """The documents as often as ``decisions`` says, with all their columns.

    ``decisions`` has doc_id, text_key and copies, one row for each document.
    Rows that agree in doc_id and text count as one document; ``combine`` makes one number of their copies.
    Texts move once, to the partition of their own id, so no key is hot, and aren't sorted: the
    decisions of a partition are looked up in memory.  Only rows that are repeated are put together.
    """
    total = (decisions.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
             .agg(combine("copies").cast("int").alias("_copies"), F.count(F.lit(1)).alias("_rows")).filter("_copies > 0"))
    # Packed, the documents' columns can have any names.
    packed = documents.select("doc_id", text_key().alias("_text_key"), F.struct("*").alias("_row"))

    def met(some: DataFrame) -> DataFrame:
        return (packed.join(some.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")))
                .select("_id", "_key", "_row", "_copies"))

    rows = met(total.filter("_rows = 1")).union(met(total.filter("_rows > 1")).dropDuplicates(["_id", "_key"]))
    return rows.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")
