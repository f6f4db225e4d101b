"""Collocations of each language, counted over a dictionary of recurring chunks.

Pieces of text between punctuation marks are cut into chunks wherever their own words
say so (prefix-free parsing), so passages that recur give the same chunks.  Neighbouring
chunks share the words that triggered the cut.  Distinct chunks and how often each occurs are the dictionary;
phrases are counted inside its chunks, weighted, and a phrase that two neighbours share
belongs to the second one only.

Phrases are counted by length.  A phrase is frequent only if both phrases that it is made of by
leaving out its last or first word are, so a filter of those keeps most others from being counted.
The filter has a bounded size: in a larger corpus it lets more of them through, which costs work and changes no count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import cut_lineage, map_rows, text_or_empty

#: Words of a chunk, about, where no punctuation ends it.
CHUNK = 16
#: Bits of a filter for each frequent phrase, and for all of them at most (32 MB).
BITS_EACH, MOST_BITS = 16, 1 << 28
#: Bits that one task sets.
SEGMENT = 1 << 20
#: Lower-cases A-Z; punctuation and line ends become line ends.
_TABLE = bytes(0x0A if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_COUNTS = "lang string, phrase string, n long"


def chunks_of(text: str, overlap: int, length: int = CHUNK) -> Iterator[tuple[bytes, int]]:
    """Chunks of a text and how many words at the end of each belong to the next one."""
    for piece in text.encode().translate(_TABLE).split(b"\n"):
        words = piece.split()
        begin = 0
        for at in range(1, len(words) - overlap):
            if crc32(b" ".join(words[at:at + overlap])) % length == 0:
                yield b" ".join(words[begin:at + overlap]), overlap
                begin = at
        if words:
            yield b" ".join(words[begin:]), 0


def chunk_dictionary(documents: DataFrame, overlap: int) -> DataFrame:
    """All distinct chunks of each language with their frequencies, packed into pages: lang, chunks, shared, freqs."""
    def parse(langs, texts) -> tuple:
        found = Counter((lang, *chunk) for lang, text in zip(langs.to_pylist(), texts.to_pylist(), strict=True)
                        for chunk in chunks_of(text, overlap))
        keys = list(found)
        return [lang for lang, _, _ in keys], [chunk for _, chunk, _ in keys], [shared for *_, shared in keys], list(found.values())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = batch.filter(pc.equal(langs.indices, code))
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang], "chunks": [compress(b"\n".join(rows["chunk"].to_pylist()), 1)],
                    "shared": [compress(rows["shared"].to_numpy().tobytes(), 1)], "freqs": [compress(rows["n"].to_numpy().tobytes(), 1)]})

    parsed = map_rows(documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text")), parse,
                      "lang string, chunk binary, shared int, n long")
    distinct = parsed.groupBy("lang", "chunk", "shared").agg(F.sum("n").alias("n"))
    return cut_lineage(distinct.mapInArrow(pack, "lang string, chunks binary, shared binary, freqs binary"))


class PhraseFilter:
    """Tells which phrases can be frequent: all that are, and a few others."""

    def __init__(self, bits: int, segments: dict[int, bytes]):
        self.bits = bits
        self.words = np.zeros(bits // 8, dtype=np.uint8)
        for at, data in segments.items():
            self.words[at * SEGMENT // 8:][:len(data)] = np.frombuffer(data, dtype=np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes & np.uint64(self.bits - 1)
        return (self.words[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _hash_words(words: pa.Array, lang: str) -> np.ndarray:
    seed = crc32(lang.encode())
    return np.array([xxhash.xxh3_64_intdigest(word, seed) for word in words.cast(pa.binary()).to_pylist()], dtype=np.uint64)


def _hash_phrases(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place on, from those of the words."""
    found = words[:max(0, len(words) - size + 1)]
    for i in range(1, size):
        found = found * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(found)]
        found = found ^ found >> np.uint64(29)
    return found


def _page_words(data: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of a page's chunks, and the chunk that each is in."""
    raw = np.frombuffer(data, dtype=np.uint8)
    ends = np.flatnonzero((raw == 0x20) | (raw == 0x0A))
    offsets = np.concatenate([[0], ends - np.arange(len(ends)), [len(raw) - len(ends)]]).astype(np.int32)
    joined = data.translate(None, b" \n")
    words = pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(joined)])
    return words.dictionary_encode(), np.concatenate([[0], np.cumsum(raw[ends] == 0x0A)])


def _count_page(lang: str, data: bytes, shared: np.ndarray, freqs: np.ndarray, size: int, known: PhraseFilter | None) -> pa.RecordBatch:
    """How often phrases of ``size`` words occur in a page; the phrase "" stands for the number of all words."""
    words, chunk = _page_words(data)
    codes, count = words.indices.to_numpy().astype(np.int64), len(words)
    lengths = np.bincount(chunk, minlength=len(shared))
    stops = np.cumsum(lengths)[chunk]  # where each word's chunk ends
    starts = np.arange(count)
    taken = (starts + size <= stops) & (starts < stops - shared[chunk])
    if known is not None:
        hashes = _hash_words(words.dictionary, lang)[codes]
        parts = np.zeros(count + 1, dtype=bool)
        found = known.holds(_hash_phrases(hashes, size - 1))
        parts[:len(found)] = found
        taken &= parts[:-1] & parts[1:]
    places = np.flatnonzero(taken)
    key = codes[places]
    for i in range(1, size):  # numbered anew each time, so that no key outgrows 64 bits
        _, key = np.unique(key * len(words.dictionary) + codes[places + i], return_inverse=True)
    distinct, first, of = np.unique(key, return_index=True, return_inverse=True)
    sums = np.zeros(len(distinct), dtype=np.int64)
    np.add.at(sums, of, freqs[chunk[places]])
    parts = [words.dictionary.take(pa.array(codes[places[first] + i])) for i in range(size)]
    phrases = pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]
    if size == 1:
        phrases, sums = pa.concat_arrays([phrases, pa.array([""])]), np.append(sums, sums.sum())
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(sums), pa.string()), phrases, pa.array(sums)], names=["lang", "phrase", "n"])


def _frequent(pages: DataFrame, size: int, least: int, shorter: DataFrame | None) -> DataFrame:
    """lang, phrase and n of all phrases of ``size`` words that occur ``least`` times or more."""
    known = None if shorter is None else pages.sparkSession.sparkContext.broadcast(_filter_of(shorter, size - 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                yield _count_page(page["lang"], decompress(page["chunks"]), np.frombuffer(decompress(page["shared"]), dtype=np.int32),
                                  np.frombuffer(decompress(page["freqs"]), dtype=np.int64), size, known and known.value)

    return cut_lineage(pages.mapInArrow(count, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


def _filter_of(phrases: DataFrame, size: int) -> PhraseFilter:
    """A filter that holds all ``phrases``, which have ``size`` words each."""
    bits = max(1 << 16, min(MOST_BITS, 1 << (phrases.count() * BITS_EACH).bit_length()))

    def slots(langs, phrases) -> tuple:
        found = []
        for lang, phrase in zip(langs.to_pylist(), phrases.to_pylist(), strict=True):
            found.append(int(_hash_phrases(_hash_words(pa.array(phrase.split(" ")), lang), size)[0]) & bits - 1)
        return (found,)

    def segment(rows: pa.Table) -> pa.Table:
        at = rows["slot"].to_numpy()
        setting = np.zeros(min(SEGMENT, bits), dtype=np.uint8)
        setting[at % SEGMENT] = 1
        return pa.table({"segment": [int(at[0]) // SEGMENT], "data": [np.packbits(setting, bitorder="little").tobytes()]})

    found = (map_rows(phrases.filter("phrase != ''").select("lang", "phrase"), slots, "slot long").distinct()
             .groupBy(F.floor(F.col("slot") / SEGMENT)).applyInArrow(segment, "segment long, data binary"))
    return PhraseFilter(bits, {row["segment"]: row["data"] for row in found.collect()})  # MOST_BITS at most


def _part(first: int, last: int):
    """The words of ``phrase`` from number ``first`` to ``last``."""
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def _scored(phrases: DataFrame, counts: dict[int, DataFrame], size: int) -> DataFrame:
    """``phrases`` with the score and both counts of their weakest cut."""
    cuts = []
    for k in range(1, size):
        left = counts[k].select(F.col("lang").alias("_lang"), F.col("phrase").alias("_left"), F.col("n").alias(f"l{k}"))
        right = counts[size - k].select(F.col("lang").alias("_lang"), F.col("phrase").alias("_right"), F.col("n").alias(f"r{k}"))
        phrases = (phrases.join(left, (F.col("lang") == F.col("_lang")) & (_part(1, k) == F.col("_left"))).drop("_lang", "_left")
                   .join(right, (F.col("lang") == F.col("_lang")) & (_part(k + 1, size) == F.col("_right"))).drop("_lang", "_right"))
        # Whole numbers of up to 35 digits, so nothing is rounded.
        score = F.expr(f"1000000BD * cast(a AS decimal(13,0)) * cast(a AS decimal(13,0)) div (cast(l{k} AS decimal(13,0)) * cast(r{k} AS decimal(13,0)))")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    weakest = F.least(*cuts) if len(cuts) > 1 else cuts[0]
    return phrases.withColumn("_cut", weakest).select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")


def mine_phrases(documents: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together far more often than apart.

    Phrases have 2 to ``longest`` words of one piece of text, are found ``least`` times or more (a), and score
    a * a / (l * r) in millionths, rounded down, where l and r count the parts before and after
    the cut that scores lowest.  A phrase is left out where a longer one
    with it inside has ``covered`` percent of its occurrences or more.  Returns lang, rank, phrase, a, l, r, n (all words of the
    language) and score; ties go to the more frequent phrase, then by code point.  A NULL text is
    empty, a NULL lang is "und", a repeated row counts again.  An empty table gives an empty result.
    """
    pages = chunk_dictionary(documents, longest - 1)
    counts = {1: _frequent(pages, 1, least, None)}
    for size in range(2, longest + 1):
        counts[size] = _frequent(pages, size, least, counts[size - 1])
    total = F.broadcast(counts[1].filter("phrase = ''").select("lang", F.col("n").alias("n")))  # one row for each language
    kept = []
    for size in range(2, longest + 1):
        phrases = counts[size].withColumnRenamed("n", "a")
        inside = [counts[longer].select("lang", "n", F.explode(F.array(*[_part(i, i + size - 1) for i in range(1, longer - size + 2)])).alias("_inner"))
                  for longer in range(size + 1, longest + 1)]
        if inside:
            most = (reduce(DataFrame.union, inside).groupBy(F.col("lang").alias("_lang"), "_inner").agg(F.max("n").alias("_most")))
            phrases = (phrases.join(most, (F.col("lang") == F.col("_lang")) & (F.col("phrase") == F.col("_inner")), "left")
                       .filter(F.col("_most").isNull() | (100 * F.col("_most") < covered * F.col("a"))).select("lang", "phrase", "a"))
        kept.append(_scored(phrases, counts, size))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (reduce(DataFrame.union, kept).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
