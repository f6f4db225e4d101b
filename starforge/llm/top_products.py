"""Exact top-k search by inner product over a bit-sliced index.

Components are whole numbers.  The index holds, for each attribute, a few of its
highest bits as bitmaps over the rows.  For a query, the slices of all attributes are
added with bitmap arithmetic, weighted by the query's own highest bits, which gives
every row's rounded score as a few bitmaps.  The k-th highest rounded score is found
from the most significant of them downward.  How far rounding can move a score is
known, so all rows that can still be among the first k are found as well, and only
their scores are taken in full.

Rows and queries are dealt over a grid: each task has some of the rows and some of the queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import cut_lineage, map_rows

#: Rows that one task indexes; with 64 attributes they take about 25 MB.
GROUP = 1 << 16
#: Highest bits kept of the components of rows and of queries.
ROW_BITS, QUERY_BITS = 7, 6
#: Components from this size on could give scores beyond 64 bits.
TOO_LARGE = 1 << 26
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_FOUND = "query_row long, query_id long, vec_id long, score long"


def add_bitmaps(columns: list[list[np.ndarray]], nothing: np.ndarray) -> list[np.ndarray]:
    """For each row, the sum of bitmaps of weight 1 (``columns[0]``), 2, 4 and so on, as slices from the lowest bit up."""
    slices, carried = [], []
    for column in [*columns, *[[]] * 64]:
        waiting, carried = column + carried, []
        while len(waiting) > 1:
            a, b = waiting.pop(), waiting.pop()
            either = a ^ b
            if waiting:
                c = waiting.pop()
                carried.append((a & b) | (either & c))
                waiting.append(either ^ c)
            else:
                carried.append(a & b)
                waiting.append(either)
        slices += waiting or [nothing]
        if not carried and len(slices) >= len(columns):
            break
    return slices


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def kth_highest(slices: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th highest number among ``rows``, which must hold k rows or more."""
    value, level = 0, rows
    for place in range(len(slices) - 1, -1, -1):
        high = level & slices[place]
        count = _count(high)
        if count >= k:
            level = high
            value |= 1 << place
        else:
            k -= count
            level = level & ~slices[place]
    return value


def at_least(slices: list[np.ndarray], rows: np.ndarray, value: int) -> np.ndarray:
    """Those of ``rows`` whose number is ``value`` or higher."""
    if value <= 0:
        return rows
    if value >> len(slices):
        return np.zeros_like(rows)
    more, level = np.zeros_like(rows), rows
    for place in range(len(slices) - 1, -1, -1):
        if value >> place & 1:
            level = level & slices[place]
        else:
            more |= level & slices[place]
            level = level & ~slices[place]
    return more | level


def _rounded(values: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """``values`` over a power of two, rounded so that they take about ``bits`` bits with their sign, and that power."""
    shift = max(0, int(np.abs(values).max(initial=0)).bit_length() + 1 - bits)
    return (values + (1 << shift >> 1)) >> shift, shift


def _longest(vectors: np.ndarray) -> float:
    return float(np.sqrt(np.square(vectors.astype(np.float64)).sum(axis=-1).max(initial=0)))


class BitSlicedIndex:
    """Finds the rows with the highest inner products; ``values`` has a row of whole numbers for each."""

    def __init__(self, values: np.ndarray, row_ids: np.ndarray, vec_ids: np.ndarray, bits: int = ROW_BITS):
        self.values, self.row_ids, self.vec_ids = values, row_ids, vec_ids
        rounded, self.shift = _rounded(values, bits)
        self.longest, self.off = _longest(rounded << self.shift), _longest(values - (rounded << self.shift))
        least = int(rounded.min(initial=0))
        self.width = int(rounded.max(initial=0) - least).bit_length()
        words = -(-len(values) // 64)
        lifted = np.zeros((values.shape[1], words * 64), dtype=np.int64)
        lifted[:, :len(values)] = (rounded - least).T
        self.slices = [[self._pack(attribute >> bit & 1) for bit in range(self.width)] for attribute in lifted]
        self.everyone = self._pack(np.arange(words * 64) < len(values))

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits.astype(np.uint8), bitorder="little").view(np.uint64)

    def candidates(self, query: np.ndarray, rows: np.ndarray, k: int, bits: int = QUERY_BITS) -> np.ndarray:
        """Places of all those of ``rows`` that can be among the k with the highest scores."""
        if _count(rows) > k:
            weights, shift = _rounded(query, bits)
            columns: list[list[np.ndarray]] = [[] for _ in range(self.width + bits + 1)]
            for weight, attribute in zip(weights.tolist(), self.slices, strict=True):
                for place in range(abs(weight).bit_length()):
                    if abs(weight) >> place & 1:
                        for bit, bitmap in enumerate(attribute):  # a negative weight counts what is missing
                            columns[place + bit].append(bitmap if weight > 0 else bitmap ^ _ALL)
            slices = add_bitmaps(columns, np.zeros_like(rows))
            error = _longest(query) * self.off + _longest(query - (weights << shift)) * self.longest
            reach = int(2 * error * (1 + 1e-9) / (1 << shift + self.shift)) + 1
            rows = at_least(slices, rows, kth_highest(slices, rows, k) - reach)
        return np.flatnonzero(np.unpackbits(rows.view(np.uint8), bitorder="little"))

    def search(self, query: np.ndarray, query_row: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """vec_ids and scores of the best k rows but ``query_row``, ties by the smaller vec_id."""
        others = self.everyone
        own = np.searchsorted(self.row_ids, query_row)
        if own < len(self.row_ids) and self.row_ids[own] == query_row:
            others = others.copy()
            others[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        places = self.candidates(query, others, k)
        scores, ids = self.values[places] @ query, self.vec_ids[places]
        best = np.lexsort((ids, -scores))[:k]
        return ids[best], scores[best]


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Index each cell's rows, which come first, and answer its queries."""
    held: list[pa.RecordBatch] = []
    cell, index = None, None
    for whole in batches:
        kinds, cells = whole["query"].to_numpy(zero_copy_only=False), whole["cell"].to_numpy()
        changes = np.flatnonzero((kinds[1:] != kinds[:-1]) | (cells[1:] != cells[:-1])) + 1
        for low, high in zip([0, *changes.tolist()], [*changes.tolist(), len(kinds)], strict=True):
            if low == high:
                continue
            part = whole.slice(low, high - low)
            if cells[low] != cell:
                cell, index, held = cells[low], None, []
            if not kinds[low]:
                held.append(part)
                continue
            if index is None and held:
                rows = pa.Table.from_batches(held)
                order = np.argsort(rows["row_id"].to_numpy())
                index = BitSlicedIndex(_matrix(rows["value"])[order], rows["row_id"].to_numpy()[order], rows["vec_id"].to_numpy()[order])
                held = []
            if index is None:
                continue
            queries = _matrix(part["value"])
            found = [index.search(query, row, k) for query, row in zip(queries, part["row_id"].to_pylist(), strict=True)]
            sizes = [len(ids) for ids, _ in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part["row_id"].to_numpy(), sizes)), pa.array(np.repeat(part["vec_id"].to_numpy(), sizes)),
                 pa.array(np.concatenate([ids for ids, _ in found])), pa.array(np.concatenate([scores for _, scores in found]))],
                names=["query_row", "query_id", "vec_id", "score"])


def _matrix(values) -> np.ndarray:
    data = b"".join(values.to_pylist())
    return np.frombuffer(data, dtype=np.int32).reshape(len(values), -1).astype(np.int64)


def quantise(vectors: DataFrame, scale: int) -> DataFrame:
    """row_id, vec_id, length and value (the int32 bytes of floor(scale * x) of each component) of all usable vectors."""
    def whole(row_ids, ids, vectors) -> tuple:
        values = []
        for vector in vectors.to_pylist():
            numbers = np.array([np.nan] if vector is None else vector, dtype=np.float64)  # None becomes NaN
            numbers = np.floor(scale * numbers)
            values.append(numbers.astype(np.int32).tobytes() if (np.abs(numbers) < TOO_LARGE).all() else None)
        return row_ids, ids, [len(value or b"") // 4 for value in values], values

    ids = vectors.select(F.monotonically_increasing_id().alias("row_id"), F.col("vec_id").cast("long"), "embedding")
    return map_rows(ids, whole, "row_id long, vec_id long, length int, value binary").filter("length > 0")


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, group: int = GROUP) -> DataFrame:
    """The ``k`` vectors with the highest inner products for each row where ``is_query`` (a condition on vec_id) holds.

    Components x count as floor(scale * x).  A query is compared with every row of its
    length but itself; a repeated row is a row of its own.  Returns query_id, rank (from 1),
    vec_id and score, fewer than ``k`` rows where there are fewer others; ties go to the
    smaller vec_id.  Vectors that are NULL or empty, or hold a NULL, non-finite or enormous
    (``TOO_LARGE``) component, take no part.  An empty table gives an empty result.
    """
    rows = cut_lineage(quantise(vectors, scale))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = {row["length"]: row["count"] for row in rows.groupBy("length").count().collect()}  # hardly ever more than one
    found = [_best_of_length(rows.filter(F.col("length") == length), is_query, k, -(-size // group), tasks)
             for length, size in sizes.items()]
    if not found:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.col("vec_id").alias("score"))
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("query_row").orderBy(F.col("score").desc(), F.col("vec_id"))
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _best_of_length(rows: DataFrame, is_query: Column, k: int, groups: int, tasks: int) -> DataFrame:
    """The best k of each group of rows for each query.

    Rows are dealt over ``groups``.  With few groups, queries are dealt as well, so that there is work for all tasks.
    """
    parts = max(1, -(-2 * tasks // groups))
    deal = F.xxhash64("row_id")
    indexed = rows.withColumn("query", F.lit(False)).withColumn("cell", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(parts - 1)), lambda part: F.pmod(deal, F.lit(groups)) * parts + part)))
    asked = rows.filter(is_query).withColumn("query", F.lit(True)).withColumn("cell", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(groups - 1)), lambda group: group * parts + F.pmod(deal, F.lit(parts)))))
    met = indexed.unionByName(asked).repartition("cell").sortWithinPartitions("cell", "query")
    return met.select("cell", "query", "row_id", "vec_id", "value").mapInArrow(lambda batches: _search(batches, k), _FOUND)
