"""Mixing text sources to target weights by weighted fair queueing.

Sources share a budget of words by weight, but none gives more than ``passes``
times its own size; what it cannot give is shared among the others.  Each
source queues its documents in a shuffled order, pass after pass.  A document's
virtual time is the words its source has served by then divided by the source's
target, so all sources reach their target at the same virtual time.  Sorting
all documents by virtual time and cutting at the budget gives the mix.

Running totals never gather a source in one task.  Rows are ranged into about
sqrt(n) buckets of their sort key; bucket sums are added up first, then the rows
inside each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import WORD, cut_lineage, text_key, text_or_empty


def running_total(df: DataFrame, amount: str, bucket: Column, order: Sequence[str], by: str) -> DataFrame:
    """Add ``total``: the sum of ``amount`` up to each row, in the order of bucket, then ``order``, within each ``by``."""
    ranged = df.withColumn("_bucket", bucket)
    sums = ranged.groupBy(by, "_bucket").agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(by, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(by, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.join(starts, [by, "_bucket"])
            .withColumn("total", F.col("_start") + F.sum(amount).over(inside)).drop("_bucket", "_start"))


def source_targets(sizes: DataFrame, weights: Sequence[int], passes: int) -> DataFrame:
    """One row for each source: its number, size and target.

    Sources take ``weights`` in turn, by code point with NULL last.  In the
    order of ``passes * size / weight``, sources are filled up to their limit
    for as long as an even share of what is left would exceed it.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("source_no") - 1) % len(weights) + 1)
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("source_no", F.row_number().over(place))
              .withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * F.lit(passes)))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, every = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (totals.withColumn("_level", left / weight_left)
             .withColumn("_full", F.col("_level") * F.col("weight") > F.col("limit")))
    common = F.max(F.when(~F.col("_full"), F.col("_level"))).over(every)
    return level.select(F.col("source").alias("_source"), "source_no", "source_size",
                        F.when(F.col("_full"), F.col("limit").cast("double"))
                        .otherwise(common * F.col("weight")).alias("target"))


def mix_sources(documents: DataFrame, weights: Sequence[int] = (5, 2, 1), passes: int = 3) -> DataFrame:
    """How often the mix takes each document, for a budget of all words of ``documents``.

    Returns doc_id, size (words), source_size, target, copies (0 to ``passes``),
    taken (``size * copies``) and text_key, one row for each document.  A NULL
    text has size 0, NULL sources form one source.  A source without words gets no copies.  The shuffle depends on
    doc_id alone, so reruns agree.  An empty table gives an empty result.
    """
    sizes = cut_lineage(documents.select("doc_id", "source", text_key().alias("text_key"),
                                         F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint").alias("size")))
    bits = max(1, (sizes.count().bit_length() + 1) // 2)
    targets = cut_lineage(source_targets(sizes, weights, passes))
    placed = (sizes.join(targets, sizes["source"].eqNullSafe(targets["_source"]))
              .drop("source", "_source").withColumn("_turn", F.xxhash64("doc_id")))
    queued = cut_lineage(running_total(placed, "size", F.shiftrightunsigned("_turn", 64 - bits),
                                       ["_turn", "doc_id", "text_key"], "source_no"))

    def virtual_time(nth: Column) -> Column:
        """When the middle of the document is served, so that the cut errs to either side alike; NULL in a source without words."""
        return F.try_divide(nth * F.col("source_size") + F.col("total") - F.col("size") / 2, F.col("target"))

    served = (queued.filter("size > 0").select("size", "source_no", "_turn", "doc_id", "text_key", F.explode(
        F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), virtual_time)).alias("at"), F.lit(0).alias("_all")))
    ordered = running_total(served, "size", F.floor(F.col("at") * (1 << bits)),
                            ["at", "source_no", "_turn", "doc_id", "text_key"], "_all")
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    end = ordered.filter(F.col("total") - F.col("size") / 2 <= budget).agg(F.max("at")).first()[0] or 0.0
    copies = sum((F.when(virtual_time(F.lit(nth)) <= end, 1).otherwise(0) for nth in range(passes)), F.lit(0))
    return queued.select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                         (F.col("size") * copies).cast("bigint").alias("taken"), "text_key")
