"""Deduplication of lines that several documents share.

Each line becomes a 128-bit hash.  The hashes are range-partitioned and sorted by
hash, document and position, so each key's lines arrive as one run and its first
document comes first; streaming over them takes constant memory.  A common line's
run can span many partitions.  Then its lines wait for the first document of the
run, which one short row for each partition tells.  The result for a document is
a compressed bitmap of its lines, not another copy of its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import cut_lineage, map_rows, text_key

SHORTEST_KEY = 10
#: A document without an id comes after all others.
NO_ID = (1 << 63) - 1
_LINE = "h1 long, h2 long, doc long, text_key long, position int"
_DROPPED, _WAITS, _FIRST = range(3)


def line_key(line: bytes) -> bytes:
    """ASCII white space stripped at both ends, A-Z lower-cased; what other letters are stays."""
    return line.strip(b" \t\n\x0b\x0c\r").lower()


def _line_hashes(docs, keys, texts, shortest: int) -> tuple:
    rows, positions, hashes = [], [], []
    for row, text in enumerate(texts.to_pylist()):
        for position, line in enumerate((text or "").encode().split(b"\n")):
            key = line_key(line)
            # Bytes that continue a character don't count.
            if len(key) >= shortest and (key.isascii() or len(key.decode()) >= shortest):
                rows.append(row)
                positions.append(position)
                hashes.append(blake2b(key, digest_size=16).digest())
    found = np.frombuffer(b"".join(hashes), dtype=np.int64).reshape(-1, 2)
    of = pa.array(rows, pa.int32())
    return found[:, 0], found[:, 1], docs.take(of), keys.take(of), positions


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each run's first document; tell what is dropped, and what waits for an earlier partition."""
    last, keeper, first_run, known = None, None, True, []
    for batch in batches:
        if not batch.num_rows:
            continue
        h1, h2, doc = (batch.column(i).to_numpy() for i in range(3))
        starts = np.ones(len(h1), dtype=bool)
        starts[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        opening = last is None
        if opening:
            known.append((h1[0], h2[0], doc[0]))
        starts[0] = last != (h1[0], h2[0])
        run = np.cumsum(starts)
        keepers = np.concatenate([[keeper if keeper is not None else 0], doc[starts]])[run]
        # Only the partition's first run can have begun in an earlier partition.
        waits = np.zeros(len(h1), dtype=bool) if not first_run else run == (1 if opening else 0)
        first_run = first_run and bool(waits[-1])
        last, keeper = (h1[-1], h2[-1]), keepers[-1]
        kind = np.where(waits, _WAITS, _DROPPED).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kind)], names=[*batch.schema.names, "kind"]).filter(
            pa.array(waits | (doc != keepers)))
    if last is not None:
        known.append((*last, keeper))
        values = [*zip(*known, strict=True), [0, 0], [0, 0], [_FIRST] * 2]
        kinds = [pa.int64()] * 4 + [pa.int32()] * 2
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)],
                                         names=["h1", "h2", "doc", "text_key", "position", "kind"])


def encode_bitmap(dropped: list[int]) -> bytes:
    """One bit for each line in whole bytes up to the last dropped one, 0 where it is dropped; lines beyond stay."""
    bits = np.ones((max(dropped, default=-1) // 8 + 1) * 8, dtype=np.uint8)
    bits[dropped] = 0
    return zlib.compress(np.packbits(bits).tobytes())


def apply_bitmap(text: str | None, bitmap: bytes | None) -> tuple[int, list[str]]:
    """The number of lines of ``text`` and those that stay."""
    lines = (text or "").split("\n")
    if bitmap is None:
        return len(lines), lines
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8))
    kept = [line for line, bit in zip(lines, bits, strict=False) if bit]
    return len(lines), kept + lines[len(bits):]


def repeated_lines(documents: DataFrame, shortest: int = SHORTEST_KEY) -> DataFrame:
    """Bitmaps of the documents that lose lines: doc (NO_ID for none), text_key, keep_bitmap.

    A key (see ``line_key``) of at least ``shortest`` characters that several
    documents hold keeps its lines only in the smallest doc_id, where all of
    them stay.  Rows that share a doc_id count as one document.
    """
    hashes = map_rows(documents.select(F.coalesce("doc_id", F.lit(NO_ID)), text_key(), "text"),
                      lambda *columns: _line_hashes(*columns, shortest), _LINE)
    ranged = hashes.repartitionByRange("h1", "h2", "doc").sortWithinPartitions("h1", "h2", "doc", "position")
    found = cut_lineage(ranged.mapInArrow(_stream, _LINE + ", kind int"))
    # At most two rows for each partition say where a run that spans partitions began.
    firsts = (found.filter(F.col("kind") == _FIRST).groupBy(F.col("h1").alias("_h1"), F.col("h2").alias("_h2"))
              .agg(F.min("doc").alias("_keeper")))
    waiting = found.filter(F.col("kind") == _WAITS).join(
        F.broadcast(firsts), (F.col("h1") == F.col("_h1")) & (F.col("h2") == F.col("_h2")))
    dropped = found.filter(F.col("kind") == _DROPPED).select("doc", "text_key", "position").union(
        waiting.filter("doc != _keeper").select("doc", "text_key", "position"))
    lists = dropped.groupBy("doc", "text_key").agg(F.collect_set("position"))
    return map_rows(lists, lambda doc, key, places: (doc, key, [encode_bitmap(x) for x in places.to_pylist()]),
                    "doc long, text_key long, keep_bitmap binary")


def with_keep_bitmaps(documents: DataFrame, shortest: int = SHORTEST_KEY) -> DataFrame:
    """doc_id, text and keep_bitmap of each document; the bitmap is NULL where all lines stay, see ``apply_bitmap``.

    NULL texts are one empty line.  An empty table gives an empty result; other columns are ignored.
    The bitmaps are the small side of the join, so texts are shuffled but not sorted.
    """
    bitmaps = repeated_lines(documents, shortest).select(
        F.col("doc").alias("_doc"), F.col("text_key").alias("_key"), "keep_bitmap").hint("shuffle_hash")
    return documents.select("doc_id", "text").join(
        bitmaps, (F.coalesce("doc_id", F.lit(NO_ID)) == F.col("_doc")) & (text_key() == F.col("_key")), "left").select(
        "doc_id", "text", "keep_bitmap")
