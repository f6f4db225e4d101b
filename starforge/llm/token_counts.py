"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton finds all pieces that end at each character.  Going
through them, the best score and its number of pieces are carried along; no path
is kept.  Of equal scores, the one whose last piece starts first wins, as in the
unigram tokenizers themselves.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from math import inf

import ahocorasick
from pyspark.sql import DataFrame

from starforge.llm.common import map_rows

#: Stands for a space in pieces.
SPACE = "▁"
#: How much less an unknown character scores than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Longest word whose count is remembered, and characters of remembered words at most (about 50 MB).
SHORT, REMEMBERED = 64, 1 << 21


class UnigramCounter(dict):
    """Counts tokens; as a dictionary, it holds (score, count) of the words met so far."""

    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        super().__init__()
        self.remembered = 0
        self.matcher = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matcher.add_word(piece, (len(piece), score))
        self.matcher.make_automaton()
        self.letters = frozenset(piece for piece, _ in pieces if len(piece) == 1)
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        # Where no piece goes on past a word's end, words can be counted one by one.
        apart = all(SPACE not in piece.lstrip(SPACE) for piece, _ in pieces)
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if apart else "(?s).+")

    def __missing__(self, word: str) -> tuple[float, int]:
        found = self._best_known(word) if self.letters.issuperset(word) else self._best(word)
        if len(word) <= SHORT:
            if self.remembered >= REMEMBERED:
                self.forget()
            self[word] = found
            self.remembered += len(word)
        return found

    def forget(self) -> None:
        """Drop all that was remembered of earlier texts."""
        self.clear()
        self.remembered = 0

    def _best_known(self, word: str) -> tuple[float, int]:
        """``_best`` of a word whose characters are all pieces, so that none is unknown."""
        scores, counts = [-inf] * len(word) + [0.0], [0] * (len(word) + 1)  # place -1 is the word's start
        for last, (length, score) in self.matcher.iter(word):  # for each end, the longest piece first
            total = scores[last - length] + score
            if total > scores[last]:
                scores[last] = total
                counts[last] = counts[last - length] + 1
        return scores[len(word) - 1], counts[len(word) - 1]

    def _best(self, word: str) -> tuple[float, int]:
        size = len(word)
        scores, counts = [0.0] * (size + 1), [0] * (size + 1)
        done, single = 0, True  # the end being filled, and whether a piece of one character ends there
        for last, (length, score) in self.matcher.iter(word):  # for each end, the longest piece first
            end = last + 1
            if end != done:
                if not single:
                    self._pass_unknown(word, scores, counts, done)
                for skipped in range(done + 1, end):
                    scores[skipped] = -inf
                    self._pass_unknown(word, scores, counts, skipped)
                done, single, best = end, False, -inf
            total = scores[end - length] + score
            if total > best:
                scores[end] = best = total
                counts[end] = counts[end - length] + 1
            if length == 1:
                single = True
        if not single:
            self._pass_unknown(word, scores, counts, done)
        for skipped in range(done + 1, size + 1):
            scores[skipped] = -inf
            self._pass_unknown(word, scores, counts, skipped)
        return scores[size], counts[size]

    def _pass_unknown(self, word: str, scores: list[float], counts: list[int], end: int) -> None:
        """Take the character before ``end`` as unknown if that scores more."""
        total = scores[end - 1] + self.unknown
        if total > scores[end]:
            scores[end] = total
            counts[end] = counts[end - 1] + len(word[end - 1].encode())

    def count(self, text: str | None) -> tuple[int, float]:
        """Tokens and score of ``text``; unknown characters count one token for each byte.  None and "" have none."""
        if not text:
            return 0, 0.0
        found = list(map(self.__getitem__, self.words.findall(SPACE + text.replace(" ", SPACE))))
        return sum(count for _, count in found), sum(score for score, _ in found)


@lru_cache(maxsize=2)
def counter(pieces: tuple[tuple[str, float], ...]) -> UnigramCounter:
    """One counter for each process and vocabulary."""
    return UnigramCounter(pieces)


def read_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> tuple[tuple[str, float], ...]:
    """Pieces and scores of a model file in ``folder`` (TOKENIZER_DIR unless given), without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))


def count_tokens(documents: DataFrame, pieces: tuple[tuple[str, float], ...]) -> DataFrame:
    """doc_id, n_tokens and score of each whole text; NULL and empty texts have 0 tokens."""
    sent = documents.sparkSession.sparkContext.broadcast(pieces)  # a vocabulary, of fixed size

    def counts(ids, texts) -> tuple:
        count = counter(sent.value).count  # looked up once: that alone takes as long as counting a short text
        found = [count(text.as_py()) for text in texts]
        return ids, [n for n, _ in found], [score for _, score in found]

    return map_rows(documents.select("doc_id", "text"), counts, "doc_id long, n_tokens long, score double",
                    lambda: counter(sent.value).forget())
