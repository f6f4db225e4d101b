"""Byte-pair encoding by a tokenization automaton.

The automaton accepts exactly the token sequences that the merge list produces.
It starts with one state, in which any byte may follow any other.  Each merge
(u, v) -> w adds one gadget: a state after u from which v can no longer be
reached, and an arc w wherever u then v could be read.  What a state inherits is
kept by reference: after w, all that could follow v when w was made may follow,
and w may follow wherever u could when w was made.

An accepted path is unique, and so is that of each beginning of a word.  Words are
therefore read once from left to right, many at a time: among the tokens that end at a
place, the one arc that leads on from where it begins gives the state there.  Nothing is tried and
taken back.  Arcs are looked up in a table that fills as words need them.  Decoding emits the arcs' labels.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import map_rows

#: How the byte-level vocabulary splits text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Longest word that is read together with others, in bytes.
SHORT = 64
#: Characters of texts, or of new words, that are taken at once; characters of remembered words (about 50 MB with their tokens).
AT_ONCE, REMEMBERED = 1 << 20, 1 << 21
#: Places of the transition table; a new transition takes the place of an older one.
TRANSITIONS = 1 << 20
_NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next one from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class BpeAutomaton:
    """Encodes and decodes texts."""

    def __init__(self, tokenizer: str):
        """``tokenizer``: contents of a byte-level BPE tokenizer.json."""
        spec = json.loads(tokenizer)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        self.labels = {i: bytes(map(letters.__getitem__, token)) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels |= {i: content.encode() for content, i in self.special.items()}
        self.names = {i: str(i) for i in self.labels}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # Of each token: itself and its first (last) parts in turn, with the merge that ended each.
        self.firsts = {i: ((i, _NEVER),) for i in self.labels}
        self.lasts = dict(self.firsts)
        self.closed: dict[int, dict[int, int]] = {}  # u: {v: the merge after which v no longer follows u}
        reached = {i for token, i in ids.items() if len(token) == 1}
        for time, merge in enumerate(spec["model"]["merges"]):
            u, v = (ids[part] for part in (merge.split(" ") if isinstance(merge, str) else merge))
            w = ids["".join(merge.split(" ") if isinstance(merge, str) else merge)]
            if u in reached and v in reached and self._follows(u, v, time):
                self._add_gadget(u, v, w, time)
                reached.add(w)
        # Words are spelled in letters of one byte each.
        self.matcher = ahocorasick.Automaton()
        self.lengths = np.zeros(max(self.labels) + 1, dtype=np.int64)
        for i in reached:
            self.matcher.add_word(self.labels[i].decode("latin-1"), i)
            self.lengths[i] = len(self.labels[i])
        self.matcher.make_automaton()
        self.forget()

    def forget(self) -> None:
        """Drop all that was remembered of earlier texts."""
        self.arcs = np.full(TRANSITIONS, -1, dtype=np.int64)
        self.words = {content: number for number, content in enumerate(self.special)}  # the number of each word
        self.ends = np.arange(len(self.words) + 1)  # where the tokens of each begin and end
        self.tokens = np.array(list(self.special.values()), dtype=np.int32)
        self.remembered = 0

    def _add_gadget(self, u: int, v: int, w: int, time: int) -> None:
        closed = self.closed.setdefault(u, {})
        closed[v] = time
        if u == v:
            closed[w] = time  # of three in a row, the first two merge
        self.firsts[w] = ((w, _NEVER), *((part, min(until, time)) for part, until in self.firsts[u]))
        self.lasts[w] = ((w, _NEVER), *((part, min(until, time)) for part, until in self.lasts[v]))

    def _follows(self, before: int, after: int, time: int = _NEVER) -> bool:
        """Whether the state after ``before`` has an arc ``after``, as of merge ``time``."""
        firsts = self.firsts[after]
        for last, until in self.lasts[before]:
            closed = self.closed.get(last)
            if closed:
                for first, limit in firsts:
                    since = closed.get(first)
                    if since is not None and since < until and since < limit and since < time:
                        return False
        return True

    def _open(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Look up arcs in the table, where new ones are entered."""
        arcs = before << 20 | after
        places = (arcs * 0x9E3779B1 >> 12) % TRANSITIONS
        found = self.arcs[places]
        missing = np.flatnonzero(found >> 1 != arcs)
        if len(missing):
            new, of = np.unique(arcs[missing], return_inverse=True)
            open_ = [self._follows(arc >> 20, arc & (1 << 20) - 1) for arc in new.tolist()]
            found[missing] = (new << 1 | np.array(open_, dtype=np.int64))[of]
            self.arcs[places[missing]] = found[missing]
        return (found & 1).astype(bool)

    def _read(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all ``words``, one after another, and how many each has; none is empty."""
        letters = [word if word.isascii() else word.encode().decode("latin-1") for word in words]
        sizes = np.fromiter(map(len, letters), np.int64, len(letters))
        starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])  # a letter of no token stands between words
        flat = np.fromiter(chain.from_iterable(self.matcher.iter("\uffff".join(letters))), np.int64).reshape(-1, 2)
        ends, tokens = flat[:, 0] + 1, flat[:, 1]
        begins = ends - self.lengths[tokens]
        at = ends - np.repeat(starts, sizes + 1)[ends - 1]  # letters of the word up to here
        order = np.argsort(at, kind="stable")
        ends, begins, tokens, first = ends[order], begins[order], tokens[order], (at == self.lengths[tokens])[order]
        bounds = np.searchsorted(at[order], np.arange(1, int(sizes.max()) + 2))
        state = np.zeros(int(starts[-1] + sizes[-1]) + 1, dtype=np.int64)  # the token that ends at each place
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            whole = first[low:high]
            fits = low + np.flatnonzero(whole)
            others = low + np.flatnonzero(~whole)
            leads = self._open(state[begins[others]], tokens[others])
            state[ends[fits]] = tokens[fits]
            state[ends[others[leads]]] = tokens[others[leads]]
        place, word = starts + sizes, np.arange(len(words))
        found, owners = [], []
        while len(word):
            last = state[place]
            found.append(last)
            owners.append(word)
            place = place - self.lengths[last]
            on = place > starts[word]
            place, word = place[on], word[on]
        owner = np.concatenate(owners[::-1])
        return np.concatenate(found[::-1])[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _read_long(self, word: str) -> np.ndarray:
        """The tokens of one word of any length."""
        letters = word.encode().decode("latin-1")
        state, open_ = np.zeros(len(letters) + 1, dtype=np.int32), {}
        for last, token in self.matcher.iter(letters):
            begin = last + 1 - len(self.labels[token])
            arc = int(state[begin]), token
            if begin and arc not in open_:
                if len(open_) >= TRANSITIONS // 8:
                    open_.clear()
                open_[arc] = self._follows(*arc)
            if not begin or open_[arc]:
                state[last + 1] = token
        place, path = len(letters), []
        while place:
            path.append(state[place])
            place -= len(self.labels[int(path[-1])])
        return np.array(path[::-1], dtype=np.int32)

    def _learn(self, words: list[str]) -> None:
        """Number new words and remember their tokens."""
        short = [word for word in words if len(word) * 4 <= SHORT or len(word.encode()) <= SHORT]
        long = sorted(set(words).difference(short)) if len(short) < len(words) else []
        tokens, counts = [self.tokens], []
        for begin in range(0, len(short), AT_ONCE // SHORT):
            found, each = self._read(short[begin:begin + AT_ONCE // SHORT])
            tokens.append(found.astype(np.int32))
            counts.append(each)
        tokens += map(self._read_long, long)
        counts.append(np.array([len(found) for found in tokens[len(tokens) - len(long):]], dtype=np.int64))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(counts))])
        self.tokens = np.concatenate(tokens)
        self.words.update(zip([*short, *long], range(len(self.words), len(self.words) + len(words)), strict=True))
        self.remembered += sum(map(len, words))

    def _split(self, text: str) -> list[str]:
        """Words of ``text``, and its special tokens as they are."""
        if not self.marks or not self.marks.search(text):
            return WORDS.findall(text)
        return [word for i, part in enumerate(self.marks.split(text)) for word in ([part] if i % 2 else WORDS.findall(part))]

    def encode_all(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text in turn; None has none, like an empty text."""
        begin = 0
        while begin < len(texts):
            split, size, end = [], 0, begin
            while end < len(texts) and size < AT_ONCE:
                split.append(self._split(texts[end] or ""))
                size += len(texts[end] or "")
                end += 1
            if self.remembered > REMEMBERED:
                self.forget()
            self._learn(list(set().union(*split).difference(self.words)))
            for words in split:
                numbers = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
                starts, counts = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
                before = np.cumsum(counts) - counts
                yield self.tokens[np.repeat(starts - before, counts) + np.arange(counts.sum())]
            begin = end

    def encode(self, text: str | None) -> list[int]:
        """Token ids of one text."""
        return next(self.encode_all([text])).tolist()

    def decode(self, ids: list[int]) -> str:
        """The labels of ``ids`` in turn; bytes that are no character become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode(errors="replace")


@lru_cache(maxsize=2)
def automaton(tokenizer: str) -> BpeAutomaton:
    """One automaton for each process and tokenizer."""
    return BpeAutomaton(tokenizer)


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file of ``folder``, which is TOKENIZER_DIR unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and tokens (array of ids) of each whole text; a NULL text has no tokens."""
    sent = documents.sparkSession.sparkContext.broadcast(tokenizer)  # a vocabulary, of fixed size
    return map_rows(documents.select("doc_id", "text"), lambda ids, texts: (
        ids, list(automaton(sent.value).encode_all(texts.to_pylist()))), "doc_id long, tokens array<int>",
        lambda: automaton(sent.value).forget())


def round_trip_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Token count and SHA-256 of ids and of the decoded text, one row for each document.

    Encodes and decodes in one pass, so that long token lists stay in the task
    that makes them.  A NULL text counts as empty; other columns are ignored.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def digests(ids, texts) -> tuple:
        bpe, counts, id_digests, text_digests = automaton(sent.value), [], [], []
        for tokens in map(np.ndarray.tolist, bpe.encode_all(texts.to_pylist())):
            counts.append(len(tokens))
            id_digests.append(sha256(",".join(map(bpe.names.__getitem__, tokens)).encode()).hexdigest())
            text_digests.append(sha256(bpe.decode(tokens).encode()).hexdigest())
        return ids, counts, id_digests, text_digests

    return map_rows(documents.select(F.col("doc_id"), "text"), digests,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", lambda: automaton(sent.value).forget())
