"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint is split into blocks.  Two fingerprints that differ in at most
``distance`` bits agree in all but ``distance`` blocks, so they share at least
one choice of the remaining blocks; only fingerprints that share one are compared.
Equal fingerprints are one node.  A block that many fingerprints share is dealt
over tasks as pairs of chunks, so every pair of them still meets, and each task
returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import cut_lineage, map_rows, text_key
from starforge.llm.components import connected_components

#: Blocks beside the ``distance`` ones that may differ; three of them are 27 bits for a distance of 4.
SHARED_BLOCKS = 3
#: Fingerprints of one block that one task compares at once.
CHUNK = 4096
_SPACE = re.compile(rb"[ \t\n\x0b\x0c\r]+")


def fingerprint(text: str | None, words: int = 4) -> int:
    """Signed 64-bit SimHash: a bit is 1 if it is set in over half of the shingles' XXH64 (seed 42).

    A-Z is lower-cased, shingles are ``words`` words joined by a space and count
    as often as they occur; a shorter text is one shingle, one without words gives 0.
    """
    parts = _SPACE.split((text or "").encode().lower())
    parts = [part for part in parts if part]
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(part) + 1 for part in parts]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[words - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[i:j], 42) for i, j in zip(starts, stops, strict=False)]), np.uint8)
    count = len(stops)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, 1 << 14):
        ones += np.unpackbits(hashes[8 * at:8 * (at + (1 << 14))]).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def block_masks(distance: int, shared: int = SHARED_BLOCKS) -> list[int]:
    """Signed masks of every choice of ``shared`` among ``distance + shared`` blocks."""
    edges = np.linspace(0, 64, distance + shared + 1).round().astype(int).tolist()
    blocks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, shared)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def bits_apart(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """In how many bits signed fingerprints differ; of a negative number, NumPy would count the bits of its absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of all pairs in ``prints`` that differ in at most ``distance`` bits."""
    left, rest, queue = [], prints, []
    right = []
    while len(rest) or queue:
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        node = queue.pop()
        near = bits_apart(rest, node) <= distance
        found = rest[near]
        if len(found):
            rest = rest[~near]
            queue.extend(found)
            left.append(np.full(len(found), node))
            right.append(found)
        if not len(rest):
            break
    none = prints[:0]
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _compare(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links inside each run of rows with one (block, value, chunks) key."""
    kept: list[np.ndarray] = []

    def links(rows: np.ndarray) -> pa.RecordBatch:
        change = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1
        bounds = np.concatenate([[0], change, [len(rows)]])
        sizes, prints = np.diff(bounds), rows[:, 3]
        pair = bounds[:-1][sizes == 2]
        pair = pair[bits_apart(prints[pair], prints[pair + 1]) <= distance]
        out = [(prints[pair], prints[pair + 1])]
        out += [spanning_links(prints[a:a + n], distance)
                for a, n in zip(bounds[:-1][sizes > 2], sizes[sizes > 2], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([x[i] for x in out])) for i in (0, 1)], names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([c.to_numpy() for c in batch.columns], axis=1)
        same = (rows[:, :3] == rows[-1, :3]).all(axis=1)
        if same.all() and (not kept or (kept[-1][-1, :3] == rows[-1, :3]).all()):
            kept.append(rows)
            continue
        begin = len(rows) - int(np.argmin(same[::-1])) if not same.all() else 0
        yield links(np.concatenate([*kept, rows[:begin]]))
        kept = [rows[begin:]]
    if kept:
        yield links(np.concatenate(kept))


def close_links(prints: DataFrame, distance: int, shared: int = SHARED_BLOCKS, chunk: int = CHUNK) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``distance`` bits of each other."""
    masks = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in block_masks(distance, shared)])
    blocks = prints.select("fingerprint", F.posexplode(masks).alias("block", "value"))
    # Most values stand alone and end here.
    common = cut_lineage(blocks.groupBy(F.col("block").alias("_block"), F.col("value").alias("_value"))
                         .agg(F.count(F.lit(1)).alias("_size")).filter("_size > 1")
                         .withColumn("_chunks", F.ceil(F.col("_size") / F.lit(chunk)).cast("int")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("_chunks")).cast("int")
    partners = F.transform(F.sequence(F.lit(0), F.greatest(F.col("_chunks") - 2, F.lit(0))),
                           lambda i: F.when(i < own, i).otherwise(i + F.when(F.col("_chunks") > 1, 1).otherwise(0)))
    met = (blocks.join(common, (F.col("block") == F.col("_block")) & (F.col("value") == F.col("_value")))
           .select(F.col("block").cast("long").alias("block"), "value", F.explode(F.transform(
               partners, lambda i: F.least(i, own).cast("long") * (1 << 31) + F.greatest(i, own))).alias("chunks"),
               "fingerprint"))
    together = met.repartition("block", "value", "chunks").sortWithinPartitions("block", "value", "chunks")
    return together.mapInArrow(lambda batches: _compare(batches, distance), "a long, b long")


def find_near_copies(documents: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``distance`` bits.

    Returns doc_id, fingerprint (long), component_id (the smallest doc_id
    reachable over links, its own included), kept (TRUE for the document of that
    id) and text_key, one row for each document.  Texts without words have
    fingerprint 0 and link like others.  NULL ids come last, so component_id is
    NULL only where no document of a component has an id.  Of rows that share the
    smallest id, the text decides which is kept.  An empty table gives an empty result.
    """
    hashed = cut_lineage(map_rows(
        documents.select("doc_id", "text", text_key()),
        lambda ids, texts, keys: (ids, [fingerprint(text, words) for text in texts.to_pylist()], keys),
        "doc_id long, fingerprint long, text_key long"))
    place = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), F.col("text_key").alias("text_key"))
    prints = cut_lineage(hashed.groupBy("fingerprint").agg(F.min(place).alias("first")))
    components = connected_components(close_links(prints, distance))
    placed = (prints.join(components, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    # Read back, each of these is a shuffle of its own in the next join, so that Spark can split a hot component or fingerprint.
    smallest = cut_lineage(placed.groupBy(F.col("component").alias("_of")).agg(F.min("first").alias("_first")))
    named = cut_lineage(placed.join(smallest, F.col("component") == F.col("_of")).select(F.col("fingerprint").alias("_print"), "_first"))
    kept = F.col("doc_id").eqNullSafe(F.col("_first.doc_id")) & (F.col("text_key") == F.col("_first.text_key"))
    return hashed.join(named, F.col("fingerprint") == F.col("_print")).select(
        "doc_id", "fingerprint", F.col("_first.doc_id").alias("component_id"), kept.alias("kept"), "text_key")
