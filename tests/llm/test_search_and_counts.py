"""The conversation trie, top-k search and phrase mining against brute force, on small made-up rows."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from starforge.llm.conversation_trie import prefix_trie
from starforge.llm.phrase_mining import chunks_of, mine_phrases
from starforge.llm.top_products import BitSlicedIndex, top_products


def trie_of(rows, everyone):
    """The same nodes by listing every prefix of every conversation."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {conv: tuple(turn[2:] for turn in sorted(turns[conv])) for conv in {*turns, *everyone}}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, path in sorted(whole.items()):
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    words = lambda node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    out = []
    for node, held in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = lambda of: sum(len(other) == len(of) + 1 and other[:len(of)] == of for other in members)
        out.append((held[0], len(node), members[node[:-1]][0] if node else None, len(held), children(node),
                    sum(not children(other) for other in below), sum((len(members[other]) - 1) * words(other) for other in below),
                    sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(out, key=str)


def test_trie_matches_all_prefixes(spark):
    # Made-up turns: a common greeting, a conversation inside another, copies, NULLs, a repeated row, a long one.
    rows = [(conv, turn, "user" if turn % 2 else "bot", f"turn {conv % (turn + 1)} of\tsome  words")
            for conv in range(3, 90) for turn in range(conv % 6)]
    rows += [(200, None, None, None), (201, None, "", ""), (202, 1, "user", "a a"), (202, 1, "user", "a a"), (None, 1, "user", "a"),
             *[(203, turn, "user", "on and on") for turn in range(700)], *[(204, turn, "user", "on and on") for turn in range(699)]]
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], "conv_id long, turn int, role string, text string, node int, words string")
    everyone = spark.createDataFrame([(300,), (3,), (None,), (300,)], "conv_id long")
    small = [row for row in rows if row[0] not in (203, 204)]
    for shard in (4096, 5):
        found = prefix_trie(frame.filter("conv_id is null or conv_id not in (203, 204)"), everyone, shard)
        assert sorted(map(tuple, found.collect()), key=str) == trie_of(small, [300, 3])
    deep = {(row.conv_id, row.depth): row for row in prefix_trie(frame).filter("conv_id in (203, 204)").collect()}
    assert len(deep) == 700 and deep[203, 699].n_convs == 2 and deep[203, 700].n_children == 0
    assert deep[203, 1].saved_tokens == 3 * 699 and deep[203, 1].n_leaves == 1


def test_trie_without_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def best_of(rows, step, k, scale=256):
    usable = [(i, np.floor(scale * np.array(vector, dtype=float)).astype(int)) for i, vector in rows
              if vector and all(x is not None and np.isfinite(x) and abs(x) < 1e5 for x in vector)]
    out = []
    for place, (query, vector) in enumerate(usable):
        if query % step == 0:
            scores = [(-int(vector @ other), i) for at, (i, other) in enumerate(usable) if at != place and len(other) == len(vector)]
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_top_products_match_brute_force(spark):
    random = np.random.default_rng(4)
    rows = [(i, vector.tolist()) for i, vector in enumerate(random.normal(size=(700, 5)))]
    rows += [(i, [1.0, 0.5, 0.0, 0.0, 0.0]) for i in range(700, 900)]  # ties far beyond k
    rows += [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [float("nan")] * 5), (904, [1e30] * 5),
             (910, [2.0, 1.0]), (920, [-3.0, 1.0]), (930, [7.0]), (0, [0.0] * 5)]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, row_id int")
    for group in (1 << 16, 100):
        found = top_products(frame, F.col("vec_id") % 10 == 0, k=4, group=group)
        assert sorted(map(tuple, found.collect())) == best_of(rows, 10, 4)
    assert top_products(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_candidates_hold_the_best_and_few_others():
    values = np.random.default_rng(5).integers(-120, 120, size=(5000, 32))
    index = BitSlicedIndex(values, np.arange(5000), np.arange(5000))
    for query in values[:20]:
        scores = values @ query
        found = index.candidates(query, index.everyone, 5)
        assert set(np.argsort(-scores)[:5]) <= set(found) and len(found) < 1000


def phrases_of(rows, least, top):
    lower = {65 + i: 97 + i for i in range(26)}
    counts, out = defaultdict(Counter), []
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            counts["und" if lang is None else lang].update(
                tuple(words[i:i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1))
    for lang, count in counts.items():
        found = []
        for phrase, a in count.items():
            longer = [n for other, n in count.items() if len(other) > len(phrase) and n >= least and phrase in (other[:2], other[1:])]
            if len(phrase) > 1 and a >= least and not any(100 * n >= 50 * a for n in longer):
                cuts = [(10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                        for k in range(1, len(phrase))]
                score, _, left, right = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        total = sum(n for phrase, n in count.items() if len(phrase) == 1)
        out += [(lang, rank, phrase.decode(), -a, left, right, total, -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_phrases_match_brute_force(spark):
    random = np.random.default_rng(6)
    words = np.array(["New", "york", "city", "é", "É", "\x1c", "don't", "中文", "a", "b", "c", "of\tthe", "d.", "e,f", "g\nh"])
    rows = [(" ".join(random.choice(words, size=random.integers(1, 120))), [None, "en", "und"][i % 3]) for i in range(150)]
    rows += [(None, "en"), ("", "fr"), (" \t.", None), ("new york city " * 3000, "en"), ("w" * 100_000, "en")] + [("Same same but new york", "fr")] * 30
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, n int, phrase string")
    assert sorted(map(tuple, mine_phrases(frame, top=40).collect())) == phrases_of(rows, 10, 40)
    assert mine_phrases(frame.limit(0)).count() == 0


def test_chunks_give_each_phrase_once():
    text = " ".join(f"w{i * i % 97}" for i in range(3000))
    chunks = list(chunks_of(text, 2))
    before = sum(len(chunk.split()) - shared for chunk, shared in chunks[:5])
    assert len(chunks) > 100 and chunks[5:] == list(chunks_of(" ".join(text.split()[before:]), 2))
    starts = [words[i:i + 3] for words, shared in ((chunk.split(), shared) for chunk, shared in chunks) for i in range(len(words) - shared)]
    words = text.encode().split()
    assert starts == [words[i:i + 3] for i in range(3000)]
