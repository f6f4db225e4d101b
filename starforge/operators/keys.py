"""Dense, repeatable surrogate keys without a single-partition window.

A global ``row_number()`` over an unpartitioned window moves every row into
one task.  Instead the rows are range-partitioned on the ordering columns, so
partition i holds a contiguous slice of the order; each row takes its position
inside its (sorted) partition, and a per-partition offset — the running total
of the partition sizes, a table with one row per partition — turns local
positions into global ones.  Range bounds are sampled, so the tagged rows are
checkpointed once before the sizes are counted: positions and offsets then
come from the same materialized partitioning, even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import checkpoint_root

_PART, _MID, _SIZE, _OFFSET = "_sk_part", "_sk_mid", "_sk_size", "_sk_offset"
# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def with_surrogate_key(df: DataFrame, key: str, order_by: Sequence[str], start: int = 1,
                       key_type: str = "int", restart_by: str | None = None) -> DataFrame:
    """Number the rows of ``df`` from ``start`` in ascending order of ``order_by``.

    Strings order by code point, NULLs sort last.  ``order_by`` should make the
    order total (for a distinct table, list all its columns), otherwise tied
    rows are numbered arbitrarily.  With ``restart_by`` the numbering starts
    again at ``start`` for every value of that column, so several small tables
    can be numbered in one pass (that column must not be NULL, and the number
    of its values must stay small
    since it is one row per value in a broadcast table).  The result does not
    depend on input order or partitioning.  Returns ``key`` followed by the
    columns of ``df``.
    """
    checkpoint_root(df.sparkSession)  # fail early when no shared folder is configured
    columns = ([restart_by] if restart_by else []) + list(order_by)
    order = [F.col(c).asc_nulls_last() for c in columns]
    tagged = (df.repartitionByRange(*order)
              .sortWithinPartitions(*order)
              .select("*", F.spark_partition_id().alias(_PART),
                      F.monotonically_increasing_id().alias(_MID))
              .checkpoint(eager=True))
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE))
    # One row per partition: a bounded table, so the window and the broadcast are cheap.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFFSET))
    local = F.col(_MID) - F.shiftleft(F.col(_PART).cast("long"), _PARTITION_SHIFT)
    position = F.col(_OFFSET) + local
    keyed = tagged.join(F.broadcast(offsets), _PART)
    if restart_by:
        # Rows of earlier groups, one row per group value.
        group_sizes = tagged.groupBy(restart_by).agg(F.count(F.lit(1)).alias(_SIZE))
        earlier = Window.orderBy(F.col(restart_by).asc_nulls_last()).rowsBetween(
            Window.unboundedPreceding, -1)
        group_offsets = group_sizes.select(
            restart_by, F.coalesce(F.sum(_SIZE).over(earlier), F.lit(0)).alias("_sk_group"))
        keyed = keyed.join(F.broadcast(group_offsets), restart_by)
        position = position - F.col("_sk_group")
    number = (F.lit(start) + position).cast(key_type)
    return keyed.select(number.alias(key), *[F.col(c) for c in df.columns])


def next_key(df: DataFrame, key: str) -> DataFrame:
    """One row holding ``max(key) + 1``, or 1 for an empty table."""
    return df.agg((F.coalesce(F.max(key), F.lit(0)) + 1).alias(key))


def append_new_values(stored: DataFrame | None, values: DataFrame, key: str, column: str) -> DataFrame:
    """The distinct ``values`` that ``stored`` lacks, numbered in ascending order after its largest key.

    ``stored`` is None for a table that doesn't exist yet.  NULL is one value.
    """
    new, start = values, 1
    if stored is not None:
        there = stored.select(F.col(column).alias("_there"))
        new = values.join(there, F.col(column).eqNullSafe(F.col("_there")), "left_anti")
        start = next_key(stored, key).first()[0]
    return with_surrogate_key(new, key, [column], start)
