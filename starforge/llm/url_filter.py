"""URL rules by a cascade of Bloom filters.

A URL's keys are its host and parent domains, each with the beginnings of its
path that are as long as some rule's.  The first filter holds the listed keys.  The
second holds those keys of the corpus that the first one takes by mistake, the
third those listed keys that the second one takes, and so on until none is left.
For every key of the corpus, the first level that lacks it tells exactly whether
it is listed.  Tasks need only the filters, whose size follows the list, so no join
is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import map_rows


class BloomFilter:
    """A set of strings that takes others by mistake at about ``rate``."""

    def __init__(self, keys: Iterable[str], rate: float, seed: int):
        keys = list(keys)
        self.hashes = max(1, round(-math.log2(rate)))
        self.size = max(64, math.ceil(len(keys) * self.hashes / math.log(2)))
        self.seed, self.bits = seed, bytearray(self.size // 8 + 1)
        for key in keys:
            for place in self._places(key):
                self.bits[place >> 3] |= 1 << (place & 7)

    def _places(self, key: str) -> list[int]:
        both = xxhash.xxh3_128_intdigest(key, self.seed)
        first, step = both >> 64, both & ((1 << 64) - 1) | 1
        return [(first + i * step) % self.size for i in range(self.hashes)]

    def __contains__(self, key: str) -> bool:
        return all(self.bits[place >> 3] >> (place & 7) & 1 for place in self._places(key))


def listed(key: str, levels: Sequence[BloomFilter]) -> bool:
    """Whether the first level that lacks ``key`` is one of mistakes (or all levels have it and the last one is of listed keys)."""
    for i, level in enumerate(levels):
        if key not in level:
            return i % 2 == 1
    return len(levels) % 2 == 1


@dataclass(frozen=True)
class Rule:
    """``path`` is the beginning of the URL's path, "/" included; ``host`` also means its subdomains."""

    verdict: str
    host: str
    path: str


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without "://"."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    ends = [place for mark in "?#" if (place := rest.find(mark)) >= 0]
    rest = rest[:min(ends)] if ends else rest
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def url_keys(host: str, path: str, lengths: Sequence[int]) -> list[str]:
    """The rules that could fit, longest first; of equally long ones, that with the longer host."""
    names, hosts = host, []
    while names:
        hosts.append(names)
        names = names.partition(".")[2]
    keys = [(len(name) + n, len(name), name + path[:n]) for name in hosts for n in lengths if n <= len(path)]
    return [key for _, _, key in sorted(keys, reverse=True)]


def build_cascades(pages: DataFrame, listed_keys: dict[str, set[str]], lengths: Sequence[int]) -> dict[str, list[BloomFilter]]:
    """For each verdict, filters that tell its listed keys from all other keys of ``pages``.

    The first level's rate is set so that about as many other keys pass it as
    are listed; those come to the driver and make the next levels.  One pass finds them for all verdicts.
    """
    rows = pages.agg(F.count("url")).first()[0]
    firsts = {verdict: BloomFilter(keys, min(0.5, max(1, len(keys)) / max(2, 8 * rows)), 0) for verdict, keys in listed_keys.items()}

    def mistaken(urls) -> tuple:
        keys = {key for url in urls.to_pylist() for key in url_keys(*split_url(url), lengths)}
        found = [(verdict, key) for verdict, first in firsts.items() for key in keys
                 if key in first and key not in listed_keys[verdict]]
        return [verdict for verdict, _ in found], [key for _, key in found]

    others: dict[str, set[str]] = {verdict: set() for verdict in listed_keys}
    for verdict, key in map_rows(pages.select("url"), mistaken, "verdict string, key string").distinct().collect():
        others[verdict].add(key)
    return {verdict: _levels(first, listed_keys[verdict], others[verdict]) for verdict, first in firsts.items()}


def _levels(first: BloomFilter, keys: set[str], others: set[str]) -> list[BloomFilter]:
    """``first`` and the levels after it, until no key is mistaken."""
    levels, inside, outside = [first], others, keys
    while inside:
        levels.append(BloomFilter(inside, 0.5, len(levels)))
        inside, outside = {key for key in outside if key in levels[-1]}, inside
    return levels


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of each page.

    The longest fitting rule decides; without one, rule is NULL and the verdict
    ``otherwise``.  A NULL url, or one without "://", has an empty host and path and fits no rule.
    A repeated row is judged again; an empty table gives an empty result.
    """
    lengths = sorted({len(rule.path) for rule in rules})
    cascades = build_cascades(pages, {verdict: {r.host + r.path for r in rules if r.verdict == verdict}
                                      for verdict in sorted({rule.verdict for rule in rules})}, lengths)
    sent = pages.sparkSession.sparkContext.broadcast(cascades)  # a few bits for each rule

    def judge(ids, urls) -> tuple:
        rows = []
        for url in urls.to_pylist():
            host, path = split_url(url)
            found = next(((key, verdict) for key in url_keys(host, path, lengths)
                          for verdict, levels in sent.value.items() if listed(key, levels)), (None, otherwise))
            rows.append((host, path, *found))
        return ids, *map(list, zip(*rows, strict=True))

    return map_rows(pages.select("page_id", "url"), judge, "page_id long, host string, path string, rule string, verdict string")
