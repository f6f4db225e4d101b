"""Each text operator over the tables of a folder, as a function of (spark, source_dir).

They return short rows for each document: ids, counts and digests instead of texts.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (bpe_automaton, embedding_dedup, exact_dedup, html_extraction, line_dedup, phrase_mining,
                           quality_cnn, simhash, source_mixing, token_counts, top_products)
from starforge.llm.common import map_rows
from starforge.llm.url_filter import Rule, judge_urls
from starforge.sources.tables import read_table

#: Which sites the crawl takes: a rule for part of a domain overrides the one for all of it.
SITE_RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
              Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def deduplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of each document, how many other documents had before, and a digest of what stays."""
    def digest(ids, texts, bitmaps) -> tuple:
        rows = [line_dedup.apply_bitmap(text.as_py(), bitmap.as_py()) for text, bitmap in zip(texts, bitmaps, strict=True)]
        return (ids, [n for n, _ in rows], [n - len(kept) for n, kept in rows],
                [sha256("\n".join(kept).encode()).hexdigest() for _, kept in rows])

    return map_rows(line_dedup.with_keep_bitmaps(read_table(spark, source_dir, "documents")), digest,
                    "doc_id long, n_lines long, n_dropped long, kept_sha256 string")


def count_unigram_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of each document under a 32k vocabulary, for budgets before any text is encoded."""
    return token_counts.count_tokens(read_table(spark, source_dir, "documents"), token_counts.read_pieces())


def group_near_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies that it is in."""
    found = simhash.find_near_copies(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def group_near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links of each embedding, the group that it is in, and whether it stands for that group."""
    found = embedding_dedup.link_vectors(read_table(spark, source_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def round_trip_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of each document's byte-pair tokens, and a digest of the text decoded from them."""
    return bpe_automaton.round_trip_digests(read_table(spark, source_dir, "documents"), bpe_automaton.read_tokenizer())


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of sources with weights 5, 2 and 1 takes."""
    return source_mixing.mix_sources(read_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def group_equal_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of identical texts that each document is in, and which document stays."""
    return exact_dedup.find_exact_copies(read_table(spark, source_dir, "documents")).drop("text_key")


def extract_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of each web page."""
    return html_extraction.extract_pages(read_table(spark, source_dir, "pages"))


def judge_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages the site rules allow."""
    return judge_urls(read_table(spark, source_dir, "pages"), SITE_RULES)


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labelled ones."""
    return quality_cnn.score_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def find_top_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five embeddings most like each fiftieth one, by exact inner products of components in 256ths."""
    return top_products.top_products(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def mine_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest collocations of two and three words in each language."""
    return phrase_mining.mine_phrases(read_table(spark, source_dir, "documents"))
