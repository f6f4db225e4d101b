"""What the text queries return, against plain versions of each, on small made-up tables and on empty ones."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from pathlib import Path
from urllib.parse import urlparse

import pytest
import xxhash

import corpus_pipeline
from starforge.llm import bpe_automaton, queries
from starforge.llm.html_extraction import extract_text

SCHEMAS = {"documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int",
           "pages": "page_id long, url string, html string", "embeddings": "vec_id long, embedding array<float>, label int"}


def made_up_rows():
    random.seed(11)
    good, bad = "the river runs past a small town where people read and write".split(), "WIN $$$ click NOW!!! 777 free >>>".split()
    texts = [" ".join(random.choices(bad if i % 3 == 0 else good, k=random.randint(20, 60))) + f"\nShared line {i % 4} of many\nx" for i in range(60)]
    texts += [texts[1], texts[1], texts[2] + " end", None, "", "", " \n\t", "É" * 9000, "word " * 4000, "\x1c\x85 odd\r\nspaces"]
    documents = [(i, text, "en", ["a", "b", None][i % 3], None) for i, text in enumerate(texts)]
    return {"documents": documents, "labels": [(i, int(i % 3 != 0), 0) for i in range(60)],
            "pages": [(1, "http://a.org/x", "<article><p>Some text</article>"), (2, None, None), (3, "", "")],
            "embeddings": [(i, [float(i % 7), 1.0, 0.5], 0) for i in range(30)] + [(40, None, None)]}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    rows, out = made_up_rows(), []
    for name, tables in (("rows", rows), ("none", {table: [] for table in rows})):
        path = str(tmp_path_factory.mktemp(name))
        for table, found in tables.items():
            spark.createDataFrame(found, SCHEMAS[table]).write.parquet(f"{path}/{table}.parquet")
        out.append(path)
    return out


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def result(query, spark, folder):
    return sorted((tuple(row) for row in query(spark, folder).collect()), key=lambda row: row[0])


TEXTS = [(i, text or "") for i, text, *_ in made_up_rows()["documents"]]


def test_line_digests(spark, folders):
    low = str.maketrans({65 + i: 97 + i for i in range(26)})
    keys = lambda text: [line.strip(" \t\n\x0b\x0c\r").translate(low) for line in text.split("\n")]
    holders = defaultdict(set)
    for i, text in TEXTS:
        for key in keys(text):
            holders[key].add(i)
    expected = []
    for i, text in TEXTS:
        stay = [line for line, key in zip(text.split("\n"), keys(text), strict=True) if len(key) < 10 or min(holders[key]) == i]
        expected.append((i, text.count("\n") + 1, text.count("\n") + 1 - len(stay), digest("\n".join(stay))))
    assert result(queries.deduplicate_lines, spark, folders[0]) == expected


def test_fingerprints(spark, folders):
    expected = []
    for _, text in TEXTS:
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
        expected.append(f"{sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)):016x}")
    assert [row[1] for row in result(queries.group_near_documents, spark, folders[0])] == expected


def test_token_digests(spark, folders):
    from tokenizers import Tokenizer
    library = Tokenizer.from_str(bpe_automaton.read_tokenizer())
    tokens = [library.encode(text, add_special_tokens=False).ids for _, text in TEXTS]
    assert result(queries.round_trip_tokens, spark, folders[0]) == [
        (i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))) for (i, _), ids in zip(TEXTS, tokens, strict=True)]


def test_equal_texts(spark, folders):
    groups = defaultdict(list)
    for i, text in TEXTS:
        groups[text].append(i)
    assert [row[:5] for row in result(queries.group_equal_documents, spark, folders[0])] == [
        (i, max(groups[text]), len(groups[text]), i == max(groups[text]), digest(text)) for i, text in TEXTS]


def test_pages(spark, folders):
    texts = {i: extract_text(html) for i, _, html in made_up_rows()["pages"]}
    assert result(queries.extract_articles, spark, folders[0]) == [(i, url, texts[i], len(texts[i])) for i, url, _ in made_up_rows()["pages"]]
    assert texts[1] == "Some text" and result(queries.judge_pages, spark, folders[0]) == [
        (1, "a.org", "/x", "org/", "allow"), (2, "", "", None, "allow"), (3, "", "", None, "allow")]


def test_all_queries_take_empty_tables(spark, folders):
    for query in (queries.deduplicate_lines, queries.count_unigram_tokens, queries.group_near_documents, queries.group_near_vectors, queries.round_trip_tokens,
                  queries.mix_documents, queries.group_equal_documents, queries.extract_articles, queries.judge_pages, queries.score_quality,
                  queries.find_top_vectors, queries.mine_collocations, corpus_pipeline.run):
        assert query(spark, folders[1]).count() == 0, query.__name__


def test_pipeline_keeps_good_texts_once(spark, folders):
    tokens = corpus_pipeline.run(spark, folders[0])
    found = tokens.collect()
    stored = Path(urlparse(tokens.inputFiles()[0]).path).parent
    assert list(stored.parent.iterdir()) == [stored]  # no stage's documents are left over
    again = corpus_pipeline.run(spark, folders[0]).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    bpe = bpe_automaton.BpeAutomaton(bpe_automaton.read_tokenizer())
    texts = dict(TEXTS)
    assert all(bpe.decode(row.tokens) == texts[row.doc_id] for row in found)
    ids = {row.doc_id for row in found}
    good = {i for i in range(60) if i % 3}
    assert len(ids & good) >= len(good) - 3 and not ids & {i for i in range(60) if i % 3 == 0}  # the mix can leave out a few
    assert len(ids & {1, 60, 61}) <= 1
