"""Near-duplicate vectors by comparing all that can be near each other.

Each vector belongs to the shard of its nearest k-means centre.  By its angle to the
centres it is known which other shards can hold a vector within the threshold, and it
meets those, so no link is lost.  Large shards are cut into cells of bounded size.  A
task compares two cells, in double precision, and the counts of all tasks add up.
Vectors without any structure can be near each other in all shards; then the work
grows with the square of their number.

Equal vectors are one node with a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import cut_lineage, map_rows
from starforge.llm.components import connected_components

#: Vectors of the sample that the centres are fitted on; at most a 32nd as many centres.
SAMPLE = 16384
#: Vectors for each centre, and about the most in a cell.
PART = 4096
_ROWS = 512
_LINKS, _EDGE = 0, 1
#: Far above the rounding errors of angles, far below any that matters.
_SLACK = 1e-6


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(values: list[bytes]) -> np.ndarray:
    """Vectors of one length from their float64 bytes."""
    return np.frombuffer(b"".join(values), dtype=np.float64).reshape(len(values), -1)


def _by_length(values: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each length, the rows of that length, and their vectors."""
    lengths = np.array([len(value) // 8 for value in values], dtype=int)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield length, rows, _matrix([values[i] for i in rows])


def fit_centres(sample: np.ndarray, count: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Spherical k-means."""
    centres = sample[np.random.default_rng(seed).choice(len(sample), count, replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        found = np.linalg.norm(sums, axis=1) > 1e-9
        centres[found] = _unit(sums[found])
    return centres


class Shards:
    """The shards of one vector length: where their vectors lie, and their cells."""

    def __init__(self, centres: np.ndarray, first_cell: int, found: list):
        """``found`` has shard, size, and the least and largest angle to the centre for each shard with vectors."""
        self.centres, self.first_cell = centres, first_cell
        self.apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))  # unit vectors
        self.nearest, self.farthest = np.full(len(centres), np.inf), np.full(len(centres), -np.inf)
        self.parts = np.zeros(len(centres), dtype=int)
        for row in found:
            self.nearest[row["shard"]], self.farthest[row["shard"]] = row["nearest"], row["farthest"]
            self.parts[row["shard"]] = -(-row["size"] // PART)
        self.shard_of_cell = np.repeat(np.arange(len(centres)), self.parts)
        self.starts = first_cell + np.cumsum(self.parts) - self.parts

    def reached(self, vectors: np.ndarray, home: np.ndarray, threshold: float) -> np.ndarray:
        """Whether each shard can hold a vector whose cosine with each of ``vectors`` is at least ``threshold``."""
        near = vectors @ self.centres.T
        angle, most = _angle(near), _angle(threshold) + _SLACK
        # Both vectors are nearer to their own centre, so they lie on either side of the plane between the two.
        beyond = near[np.arange(len(home)), home][:, None] - near
        return ((angle >= self.nearest - most) & (angle <= self.farthest + most)
                & (beyond <= np.sqrt(2 - 2 * threshold) * self.apart[home] + _SLACK))


def _angle(cosine):
    return np.arccos(np.clip(cosine, -1, 1))


def _compare(pair: pa.Table, threshold: float) -> pa.Table:
    """For two cells, or one with itself: how many vectors each one links with, and edges that tie linked ones together."""
    cell, low = pair["cell"].to_numpy(), pair["low"].to_numpy()
    same = pair["low"][0] == pair["high"][0]
    left = pair.filter(pa.array(cell == low))
    right = left if same else pair.filter(pa.array(cell != low))
    a, b = left["node"].to_numpy(), right["node"].to_numpy()
    a_links, b_links, edges = np.zeros(len(a)), np.zeros(len(b)), []
    if len(a) and len(b):
        a_copies, b_copies = left["copies"].to_numpy(), right["copies"].to_numpy()
        vectors, others = _matrix(left["vector"].to_pylist()), _matrix(right["vector"].to_pylist())
        ties = b.copy()
        for at in range(0, len(a), _ROWS):
            block = a[at:at + _ROWS]
            row, other = np.nonzero(vectors[at:at + _ROWS] @ others.T >= threshold)
            a_links[at:at + _ROWS] = np.bincount(row, b_copies[other], len(block))
            if not same:
                b_links += np.bincount(other, a_copies[at + row], len(b))
            of, start = block.copy(), ties.copy()
            while True:
                np.minimum.at(of, row, ties[other])
                before = ties.copy()
                np.minimum.at(ties, other, of[row])
                if (ties == before).all():
                    break
            # What a tie was before is an edge of an earlier block, so all of them hold together.
            edges += [(block[of != block], of[of != block]), (b[ties != start], ties[ties != start])]
    nodes, links = np.concatenate([a, b]), np.concatenate([a_links, b_links]).astype(np.int64)
    edges = [(nodes[links > 0], links[links > 0]), *edges]
    kinds = np.repeat(np.int32([_LINKS, _EDGE]), [len(edges[0][0]), sum(len(x) for x, _ in edges[1:])])
    return pa.table({"kind": kinds, "a": np.concatenate([x for x, _ in edges]), "b": np.concatenate([x for _, x in edges])})


def _classes(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows with a row_id, and one node for each distinct usable vector."""
    value = F.col("embedding").cast("array<double>")
    usable = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(value, lambda x: x != 0)
    rows = cut_lineage(vectors.select("vec_id", F.when(usable, value).alias("value"),
                                      F.monotonically_increasing_id().alias("row_id")))
    nodes = (rows.filter("value is not null").groupBy("value")
             .agg(F.min("row_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    return rows, cut_lineage(nodes)


def _as_unit_bytes(values) -> list[bytes]:
    """Scaled by the largest component first, so that no square overflows or vanishes."""
    scaled = (row / np.abs(row).max() for row in map(np.array, values.to_pylist()))
    return [(row / np.linalg.norm(row)).tobytes() for row in scaled]


def pair_cells(nodes: DataFrame, threshold: float) -> DataFrame:
    """Each vector of ``nodes`` once for each pair of cells (low, high) in which it can have a link; ``cell`` is its own."""
    count = nodes.count()
    unit = cut_lineage(map_rows(nodes.select("node", "copies", "value"),
                                lambda node, copies, value: (node, copies, _as_unit_bytes(value)),
                                "node long, copies long, vector binary"))
    sample = [row["vector"] for row in unit.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").collect()]
    fitted = {length: fit_centres(vectors, max(1, min(count * len(rows) // (len(sample) * PART), len(rows) // 32)))
              for length, rows, vectors in _by_length(sample)}
    sent = nodes.sparkSession.sparkContext.broadcast(fitted)  # at most SAMPLE / 32 vectors, or one for each length

    def settle(node, copies, vector) -> tuple:
        values = vector.to_pylist()
        lengths, shard, angle = (np.zeros(len(values), dtype=kind) for kind in (np.int32, np.int32, float))
        for length, rows, vectors in _by_length(values):
            near = vectors @ sent.value.get(length, np.eye(1, length)).T
            lengths[rows], shard[rows], angle[rows] = length, near.argmax(axis=1), _angle(near.max(axis=1))
        return node, copies, vector, lengths, shard, angle

    settled = cut_lineage(map_rows(unit, settle, "node long, copies long, vector binary, length int, shard int, angle double"))
    found: dict[int, list] = {}
    for row in settled.groupBy("length", "shard").agg(F.count(F.lit(1)).alias("size"), F.min("angle").alias("nearest"),
                                                      F.max("angle").alias("farthest")).collect():
        found.setdefault(row["length"], []).append(row)
    shards, cells = {}, 0
    for length, rows in sorted(found.items()):
        shards[length] = Shards(fitted.get(length, np.eye(1, length)), cells, rows)
        cells += len(shards[length].shard_of_cell)
    known = nodes.sparkSession.sparkContext.broadcast(shards)

    def meet(node, copies, vector, shard, salt) -> tuple:
        values, home, salt = vector.to_pylist(), shard.to_numpy(), salt.to_numpy()
        cell, others = np.zeros(len(values), dtype=np.int64), [None] * len(values)
        for length, rows, vectors in _by_length(values):
            of = known.value[length]
            cell[rows] = of.starts[home[rows]] + salt[rows] % of.parts[home[rows]]
            for i, reached in zip(rows, of.reached(vectors, home[rows], threshold)[:, of.shard_of_cell], strict=True):
                others[i] = of.first_cell + np.flatnonzero(reached)
        return node, copies, vector, cell, others

    met = map_rows(settled.select("node", "copies", "vector", "shard", F.xxhash64("node")), meet,
                   "node long, copies long, vector binary, cell long, others array<long>")
    return met.select("node", "copies", "vector", "cell", F.explode("others").alias("other")).select(
        "node", "copies", "vector", "cell", F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high"))


def link_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``.

    Returns vec_id, n_links (other rows linked directly) and component_id (the
    smallest vec_id reachable, its own included), one row for each row.  Vectors
    of different lengths don't link, and those that are NULL, empty, zero, or hold
    NULL or non-finite components link with nothing.  An empty table gives an empty result.
    """
    rows, nodes = _classes(vectors)
    if nodes.isEmpty():
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = cut_lineage(pair_cells(nodes, threshold).groupBy("low", "high").applyInArrow(
        lambda pair: _compare(pair, threshold), "kind int, a long, b long"))
    linked = found.filter(F.col("kind") == _LINKS).groupBy(F.col("a").alias("node")).agg(F.sum("b").alias("links"))
    tied = connected_components(found.filter(F.col("kind") == _EDGE).select("a", "b")).withColumnRenamed("node", "_node")
    return _named(rows, nodes, linked, tied)


def _named(rows: DataFrame, nodes: DataFrame, linked: DataFrame, tied: DataFrame) -> DataFrame:
    """Give each row the links of its node and the smallest vec_id of its component."""
    known = cut_lineage(nodes.join(linked, "node", "left").join(tied, F.col("node") == F.col("_node"), "left").select(
        F.col("value").alias("_value"), F.coalesce("links", "copies").alias("_links"),
        F.coalesce("component", "node").alias("_component")))
    met = cut_lineage(rows.join(known, F.col("value") == F.col("_value"), "left")
                      .select("vec_id", F.col("_links") - 1, F.coalesce("_component", "row_id"))
                      .toDF("vec_id", "_links", "_component"))
    smallest = cut_lineage(met.groupBy(F.col("_component").alias("_of")).agg(F.min("vec_id").alias("component_id")))
    return met.join(smallest, F.col("_component") == F.col("_of")).select(
        "vec_id", F.greatest(F.coalesce("_links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"), "component_id")
