"""The prefix trie of conversations, by vertical bitmaps.

A node of the trie is a sequence of first turns that some conversations share.
Conversations are dealt over shards by ranges of their ids.  A shard keeps, for each
position and turn, the set of its conversations with that turn there, as a bitmap.
Going down from the root, a node's bitmap meets the bitmaps of the next position: each
meeting is a child.  A shard gives one row for each of its nodes, with the number of its
conversations there, however many they are, and those rows are added up over all shards.

Whatever is asked of a subtree is a sum over its nodes.  The shard with a node's smallest
conversation counts that node, adds it up over its own part of the trie, and the
parts are added up as well, so no walk over the whole trie is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import WORD, cut_lineage, text_or_empty

#: Conversations of a shard at most, and turns from which a shard takes no further conversation.
SHARD, SHARD_TURNS = 4096, 100_000
_ROOT = b"\0" * 16
_NODES = ("shard long, place int, size int, parent int, node binary, depth int, words long, first long, convs long, "
          "ended long, ends binary")
_PARTS = "node binary, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"


def shard_trie(ids: np.ndarray, starts: np.ndarray, turns: list[bytes | None], words: np.ndarray) -> dict[str, list]:
    """Nodes of the conversations ``ids`` from the top down, each before its subtree.

    Conversation i has the turns from ``starts[i]`` to ``starts[i + 1]``, given by their digests.
    """
    lengths = np.diff(starts).tolist()
    begin, ids = starts.tolist(), ids.tolist()
    going_on = [0] * (max(lengths, default=0) + 1)  # by position: who has a turn there
    postings: list[dict[bytes, int]] = [{} for _ in going_on]
    for i, length in enumerate(lengths):
        bit = 1 << i
        for position in range(length):
            turn = turns[begin[i] + position]
            going_on[position] |= bit
            postings[position][turn] = postings[position].get(turn, 0) | bit
    out: dict[str, list] = {name: [] for name in ("parent", "node", "depth", "words", "first", "convs", "ended", "ends")}
    todo = [(-1, _ROOT, 0, (1 << len(ids)) - 1, 0)]
    while todo:
        parent, node, depth, members, weight = todo.pop()
        place = len(out["node"])
        rest = members & going_on[depth]
        ended = members ^ rest
        ends = []
        while ended:
            last = ended.bit_length() - 1
            ends.append(ids[last])
            ended ^= 1 << last
        first = ids[(members & -members).bit_length() - 1]
        for name, value in zip(out, (parent, node, depth, weight, first, members.bit_count(), len(ends),
                                     np.array(ends[::-1], dtype=np.int64).tobytes() if ends else None), strict=True):
            out[name].append(value)
        while rest:
            at = begin[(rest & -rest).bit_length() - 1] + depth
            child = rest & postings[depth][turns[at]]
            todo.append((place, md5(node + turns[at]).digest(), depth + 1, child, int(words[at])))
            rest ^= child
    return out


def _trie_rows(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Cut a task's conversations, which come in the order of their ids, into shards of at most ``most``."""
    held: list[pa.RecordBatch] = []

    def rows(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = table["conv_id"].to_numpy()
        bounds = np.concatenate([[0], np.flatnonzero(ids[1:] != ids[:-1]) + 1, [len(ids)]])
        turns, words = table["digest"].to_pylist(), table["words"].to_numpy()
        begin = 0
        while begin < len(bounds) - 1:
            full = int(np.searchsorted(bounds, bounds[begin] + SHARD_TURNS))
            end = max(begin + 1, min(full, begin + most, len(bounds) - 1))
            low, high = bounds[begin], bounds[end]
            present = np.array([turn is not None for turn in turns[low:high]])
            starts = np.concatenate([[0], np.cumsum(present)])[bounds[begin:end + 1] - low]
            found = shard_trie(ids[bounds[begin:end]], starts, [turn for turn in turns[low:high] if turn is not None],
                               words[low:high][present])
            size = np.ones(len(found["node"]), dtype=np.int32)
            for place in range(len(size) - 1, 0, -1):
                size[found["parent"][place]] += size[place]
            columns = {"shard": np.full(len(size), ids[low]), "place": np.arange(len(size), dtype=np.int32), "size": size} | found
            whole = pa.table([pa.array(columns[field.name], type=field.type) for field in _SCHEMA], schema=_SCHEMA)
            yield from whole.to_batches(max_chunksize=10_000)
            begin = end

    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        last = batch["conv_id"][-1]
        if size > SHARD_TURNS and held[0]["conv_id"][0] != last:
            whole = pa.Table.from_batches(held)
            cut = int(np.searchsorted(whole["conv_id"].to_numpy(), last.as_py()))
            yield from rows(whole.slice(0, cut))
            held = whole.slice(cut).combine_chunks().to_batches()
            size = whole.num_rows - cut
    if held:
        yield from rows(pa.Table.from_batches(held))


_SCHEMA = pa.schema([("shard", pa.int64()), ("place", pa.int32()), ("size", pa.int32()), ("parent", pa.int32()),
                     ("node", pa.binary()), ("depth", pa.int32()), ("words", pa.int64()), ("first", pa.int64()),
                     ("convs", pa.int64()), ("ended", pa.int64()), ("ends", pa.binary())])


def _by_run(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.Table]:
    """The rows of each value of column ``name``, which come one after another."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = table[name].to_numpy()
        bounds = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for low, high in zip(bounds, bounds[1:], strict=False):
            if held and held[0][name][0].as_py() != values[low]:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(low, high - low))
    if held:
        yield pa.concat_tables(held)


def _subtree_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each shard adds to the sums of its nodes, given their totals over all shards."""
    for shard in _by_run(batches, "shard"):
        size, parent, first = (shard[name].to_numpy() for name in ("size", "parent", "first"))
        convs, least = shard["all_convs"].to_numpy(), shard["conv_id"].to_numpy()
        own = first == least
        leaf = own & (convs == shard["all_ended"].to_numpy())
        children = np.bincount(parent[1:], own[1:], len(own)).astype(np.int64)
        last = np.arange(len(own)) + size

        def below(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
            return sums[last] - sums[:-1]

        above = pa.array(least[parent], mask=~own | (parent < 0))
        yield pa.RecordBatch.from_arrays(
            [shard["node"].combine_chunks(), above, pa.array(children), pa.array(below(leaf)),
             pa.array(below(own * (convs - 1) * shard["words"].to_numpy()))],
            names=["node", "parent_conv_id", "n_children", "n_leaves", "saved_tokens"])


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which come in ascending order; no more than one shard's ids are held."""
    node, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for key, ids in zip(batch["node"].to_pylist(), batch["ends"], strict=True):
            text = ",".join(map(str, np.frombuffer(ids.as_buffer(), dtype=np.int64).tolist())).encode()
            if key == node:
                digest.update(b"," + text)
                continue
            if node is not None:
                nodes.append(node)
                digests.append(digest.hexdigest())
            node, digest = key, sha256(text)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["ended_node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["ended_node", "ends_sha256"])


def prefix_trie(turns: DataFrame, everyone: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text), from the empty one on.

    ``turns`` has conv_id, turn, role and text; a conversation's turns go by ``turn``, NULL
    first, and those alike in it in an order that reruns repeat.  A NULL role or text is empty, a row without
    conv_id is left out, a repeated row is a further turn.  ``everyone`` may name
    conversations (conv_id) that have no turns: they end at the root.

    Returns conv_id (the smallest conversation that starts so; with depth, it names the node),
    depth, parent_conv_id (NULL at the root), n_convs, n_children, n_leaves (nodes without children in
    the subtree), saved_tokens (words that a cache of prefixes saves in the subtree: those of a node's last turn for
    each conversation but one) and ends_sha256 (of the ids that end there, ascending and joined by
    commas).  No conversations give no rows.  A task holds about 100 bytes for each turn of the longest conversation.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    digest = F.unhex(F.md5(F.concat_ws(" ", F.length(role).cast("string"), role, text)))
    hashed = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    if everyone is not None:
        there = everyone.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        hashed = hashed.unionByName(there, allowMissingColumns=True)
    hashed = cut_lineage(hashed)
    dealt = hashed.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    nodes = cut_lineage(dealt.select("conv_id", "digest", "words").mapInArrow(
        lambda batches: _trie_rows(batches, shard), _NODES))
    totals = cut_lineage(nodes.groupBy(F.col("node").alias("_node")).agg(
        F.sum("convs").alias("all_convs"), F.sum("ended").alias("all_ended"), F.min("first").alias("conv_id"),
        F.first("depth").alias("depth")))
    known = nodes.drop("ends", "convs", "ended", "depth").join(totals, F.col("node") == F.col("_node"))
    parts = (known.select("shard", "place", "size", "parent", "node", "words", "first", "all_convs", "all_ended", "conv_id")
             .repartition("shard").sortWithinPartitions("shard", "place").mapInArrow(_subtree_parts, _PARTS))
    sums = parts.groupBy("node").agg(F.max("parent_conv_id").alias("parent_conv_id"), *[
        F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")])
    ends = (nodes.filter("ended > 0").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
            .select("node", "ends").mapInArrow(_digest_ends, "ended_node binary, ends_sha256 string"))
    return (totals.join(sums, F.col("node") == F.col("_node")).join(ends, F.col("node") == F.col("ended_node"), "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", F.col("all_convs").alias("n_convs"),
                    "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
