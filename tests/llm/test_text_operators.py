"""The text operators on small made-up rows, against brute force or the tokenizer libraries."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models

import corpus_pipeline
from starforge.llm import (bpe_automaton, embedding_dedup, exact_dedup, html_extraction, line_dedup, quality_cnn, simhash,
                           source_mixing, token_counts, url_filter)

# Invented texts: repeated rows and ids, NULLs, an empty and a long text, shared lines, near copies.
LONG = " ".join(f"word{i}" for i in range(3000))
ROWS = [(1, "Shared line here\nown one", "a"), (2, " shared LINE here \nshort\nshort", "a"), (2, " shared LINE here \nshort\nshort", "a"),
        (3, None, None), (4, "", "b"), (None, "Shared line here", "b"), (5, LONG, "c"), (6, LONG + " end", "c"), (7, LONG, None),
        (8, "é" * 12 + "\nx", "b"), (9, "É" * 12 + "\n" + "é" * 12, "b")]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows above with columns whose names the operators might use themselves."""
    return spark.createDataFrame([(*row, 1, 2, 3) for row in ROWS],
                                 "doc_id long, text string, source string, _key int, copies int, kept int")


def test_lines_stay_in_the_first_document(docs):
    holders = defaultdict(set)
    order = lambda i: line_dedup.NO_ID if i is None else i
    keys = lambda text: [line_dedup.line_key(line.encode()).decode() for line in (text or "").split("\n")]
    for i, text, _ in ROWS:
        for key in keys(text):
            holders[key].add(order(i))
    for row in line_dedup.with_keep_bitmaps(docs).collect():
        lines = (row.text or "").split("\n")
        stay = [line for line, key in zip(lines, keys(row.text), strict=True)
                if len(key) < 10 or min(holders[key]) == order(row.doc_id)]
        assert line_dedup.apply_bitmap(row.text, row.keep_bitmap) == (len(lines), stay)


def test_exact_copies(docs):
    found = exact_dedup.find_exact_copies(docs).collect()
    assert len(found) == len(ROWS) and sum(row.kept for row in found) == len({text or "" for _, text, _ in ROWS})
    assert {row.doc_id: (row.keep_id, row.group_size) for row in found if row.doc_id in (3, 5, 2)} == {3: (4, 2), 5: (7, 2), 2: (2, 2)}


def test_near_copies_match_brute_force(docs):
    rows = simhash.find_near_copies(docs).collect()
    group = {row.fingerprint: {row.fingerprint} for row in rows}
    for a in group:
        for b in group:
            if bin((a ^ b) & (1 << 64) - 1).count("1") <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for one in group[a]:
                    group[one] = group[a]
    for row in rows:
        ids = [r.doc_id for r in rows if r.fingerprint in group[row.fingerprint] and r.doc_id is not None]
        assert row.component_id == min(ids, default=None)


def test_blocks_lose_no_link_when_split_over_tasks(spark):
    random.seed(3)
    prints = [5] + [5 ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)]
    frame = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    links = simhash.close_links(frame, 4, chunk=32).collect()
    group = {x: x for x in prints}

    def root(x):
        return x if group[x] == x else root(group[x])
    for link in links:
        assert bin(link.a ^ link.b).count("1") <= 4
        group[root(link.a)] = root(link.b)
    assert len({root(x) for x in prints}) == 1


def test_links_across_the_sign_bit(spark):
    top = -1 << 63
    groups = [{3, 2 ^ top}, {0x0FF0 << 40, (0x0FF0 << 40) ^ 1 ^ top, (0x0FF0 << 40) ^ 14 ^ top}]
    frame = spark.createDataFrame([(x,) for group in groups for x in group], "fingerprint long")
    links = {(link.a, link.b) for link in simhash.close_links(frame, 4).collect()}
    assert all({x for link in links if group & set(link) for x in link} == group for group in groups)


def test_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(0)
    base = random_.normal(size=(60, 8))
    vectors = np.concatenate([base, base[:20] + 0.05 * random_.normal(size=(20, 8)), base[:3]])
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)] + [
        (100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [None] * 8), (104, [1.0])]
    found = {r.vec_id: r for r in embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert [found[i].n_links for i in range(len(vectors))] == links.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(100, 105))


def test_links_across_shards(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PART", 600)
    random_ = np.random.default_rng(1)
    vectors = np.concatenate([random_.normal(size=(4500, 6)), [3, 0, 0, 0, 0, 0] + 0.4 * random_.normal(size=(1500, 6))])
    frame = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group, before = np.arange(len(near)), None
    while before is None or (group != before).any():
        before, group = group, np.where(near, group, len(near)).min(axis=1)
    found = sorted(embedding_dedup.link_vectors(frame).collect())
    assert [row.n_links for row in found] == (near.sum(axis=1) - 1).tolist()
    assert [row.component_id for row in found] == group.tolist()


def test_no_task_gets_a_whole_large_shard(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PART", 50)
    monkeypatch.setattr(embedding_dedup, "SAMPLE", 64)
    near = 1 + 0.01 * np.random.default_rng(2).normal(size=(600, 4))
    nodes = spark.createDataFrame([(i, 1, vector.tolist()) for i, vector in enumerate(near)], "node long, copies long, value array<double>")
    assert max(row["count"] for row in embedding_dedup.pair_cells(nodes, 0.95).groupBy("low", "high").count().collect()) < 200


def test_vectors_of_each_length_link(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [2.0, 0.0, 0.0]), (5, [1.0, 0.1, 0.0]), (6, [1.0])]
    found = embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (2, 1, 1), (3, 2, 3), (4, 2, 3), (5, 2, 3), (6, 0, 6)]


def test_byte_pairs_match_the_library():
    bpe = bpe_automaton.BpeAutomaton(bpe_automaton.read_tokenizer())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    random.seed(5)
    pieces = [" the", "ing", "'ve", "  ", "\n\n", "aaaa", "é", "中", "123", "<|endoftext|>", "\x1c", "²", *"estrnaio -='"]
    for text in [None, "", LONG, "a" * 5000, *("".join(random.choices(pieces, k=random.randint(1, 30))) for _ in range(4000))]:
        tokens = bpe.encode(text)
        assert tokens == library.encode(text or "", add_special_tokens=False).ids and bpe.decode(tokens) == (text or "")


def test_a_remembered_word_end_hides_no_longer_token():
    bpe = bpe_automaton.BpeAutomaton(bpe_automaton.read_tokenizer())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = [label.decode() for label in bpe.labels.values() if len(label) > 8 and label.isalpha() and label.isascii()]
    words = [word for label in tokens for word in ("qz" + label[:8], "qz" + label)]
    assert [found.tolist() for found in bpe.encode_all(words)] == [found.ids for found in library.encode_batch(words, add_special_tokens=False)]


def test_texts_without_spaces_are_read_whole_and_not_remembered():
    bpe, counter = bpe_automaton.BpeAutomaton(bpe_automaton.read_tokenizer()), token_counts.UnigramCounter(token_counts.read_pieces())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    random.seed(9)
    texts = ["".join(random.choices("aeinorstlhd中é", k=size)) for size in (15, 16, 17, 63, 64, 65, 3000, 50_000)]
    assert [found.tolist() for found in bpe.encode_all(texts)] == [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]
    for text in texts:
        assert counter.count(text)[0] > 0
    assert max(map(len, counter)) <= token_counts.SHORT
    bpe.forget()
    assert len(bpe.tokens) == len(bpe.words) == len(bpe.special) and bpe.encode(texts[3]) == library.encode(texts[3], add_special_tokens=False).ids


def test_unigram_counts_match_the_library():
    pieces = token_counts.read_pieces()
    counter = token_counts.UnigramCounter(pieces)
    full = [("<unk>", 0.0), *((f"<0x{i:02X}>", -5e8) for i in range(256)), *pieces]
    library = Tokenizer(models.Unigram(full, 0, True))
    random.seed(7)
    for _ in range(2000):
        text = "".join(random.choices("aeinorst lhd  \né中☃", k=random.randint(1, 30)))
        assert counter.count(text)[0] == len(library.encode("▁" + text.replace(" ", "▁"), add_special_tokens=False).ids)


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[min(i % 10, 2)]) for i in range(3000)]
    found = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, target = defaultdict(int), {}
    for row in found:
        taken[row.source_size] += row.taken
        target[row.source_size] = row.target
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
    assert all(abs(taken[s] - target[s]) <= 14 for s in target) and abs(sum(target.values()) - sum(target)) < 1e-6


def test_mix_with_a_source_without_words(spark):
    rows = [(1, "some words", "a"), (2, None, "b"), (3, "", "b"), (4, " \n", "b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {row.doc_id: row.taken for row in source_mixing.mix_sources(frame).collect()} == {1: 2, 2: 0, 3: 0, 4: 0}
    assert [row.copies for row in source_mixing.mix_sources(frame.filter("source = 'b'")).collect()] == [0, 0, 0]


def test_article_text():
    page = """<body><nav>Menu</nav><div class="cookie notice">We use cookies</div><article><h1>Title &amp; more</h1><p>Some
      <b>long</b> text of the article goes here.<p>Yes.</p><aside>Advert</aside></article><div id=comments>Nice</div><footer>End</footer>"""
    assert html_extraction.extract_text(page) == "Title & more\nSome long text of the article goes here.\nYes."
    assert html_extraction.extract_text(None) == html_extraction.extract_text("<p></p") == ""


def test_text_of_pages_built_of_divs():
    long = "A long sentence of the text that this page is about. " * 8
    lines = lambda *parts: "\n".join(part.strip() for part in parts)
    assert html_extraction.extract_text(f"<div><h1>Title</h1><div>{long}</div></div>") == lines("Title", long)
    split = f"<body><div><a>Home</a></div><div><div>{long * 6}</div><div>{long}</div></div></body>"
    assert html_extraction.extract_text(split).endswith(lines(long * 6, long))


SENTENCES = "A long sentence of the text that this page is about. " * 8
HEADLINES = "".join(f'<li><a href="/{i}">Some headline {i}</a></li>' for i in range(6))


@pytest.mark.parametrize("page, kept", [
    # Made-up pages; LONG stands for a long paragraph, LINKS for a list of headlines.
    ('<div class="top"><a>Home</a> <a>News</a></div><div><h1>T</h1><p>LONG<p>Yes.<p>LONG</div><div class="bottom">Copyright</div>', ["T", "LONG", "Yes.", "LONG"]),
    ('<div class="top"><a>Home</a> <a>News</a></div><h1>T</h1><p>LONG</p><p>LONG</p><p>End.</p><div class="bottom">Copyright</div>', ["T", "LONG", "LONG", "End."]),
    ('<div class="site-header"><h2>My site</h2></div><div><p>LONG</p><p>LONG</p></div><div><h3>Most read</h3>LINKS</div>', ["LONG", "LONG"]),
    ("<main>LINKS<p>LONG</p><div><a>One more</a><br><div><a>Two more</a></div><p><a>Three</a></div><p>LONG</p></main>", ["LONG", "LONG"]),
    ('<article><p>LONG<div class="ad-hoc"><p>LONG</div><div class="social-history"><p>LONG</div></article>', ["LONG", "LONG", "LONG"]),
    ('<article><header><h1>T</h1></header><p>LONG <a>with a link</a></p><ul><li>One</li><li>Two</li></ul></article><div class="comment-list"><p>LONG</div>',
     ["T", "LONG with a link", "One", "Two"])])
def test_links_and_edges_go_and_text_stays(page, kept):
    page = page.replace("LONG", SENTENCES).replace("LINKS", f"<ul>{HEADLINES}</ul>")
    assert html_extraction.extract_text(f"<body>{page}</body>").split("\n") == [line.replace("LONG", SENTENCES.strip()) for line in kept]


def test_url_rules_match_brute_force(spark):
    rules = [url_filter.Rule("block", "x.org", "/a"), url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "com", "/b/")]
    urls = [None, "x.org/a", "http://X.org/abc?q", "http://yx.org/a", "https://s.x.org/b#c", "http://x.org", "http://t.com/b/1", "http://t.com/c"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    for row in found:
        fits = [r for r in rules if f".{row.host}".endswith(f".{r.host}") and row.path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        assert (row.rule, row.verdict) == ((best.host + best.path, best.verdict) if best else (None, "allow"))


def test_quality_on_held_out_documents(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
    scored = quality_cnn.score_documents(read("documents"), read("labels")).filter("held_out").join(read("labels"), "doc_id")
    rows = scored.collect()
    assert sum(row.predicted == row.quality for row in rows) >= 0.95 * len(rows)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for operator in (line_dedup.with_keep_bitmaps, exact_dedup.find_exact_copies, simhash.find_near_copies, source_mixing.mix_sources):
        assert operator(none).count() == 0


def test_stages_keep_columns_and_one_copy(spark, docs):
    once = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert once.columns == docs.columns and once.count() == len({text or "" for _, text, _ in ROWS})
    near = corpus_pipeline.drop_near_copies(spark, once, "")
    assert near.columns == docs.columns and [row.doc_id for row in near.collect() if row.doc_id in (6, 7)] == [6]
