"""From raw documents to a mixed and tokenized training corpus.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is stored
and read again as the next stage's documents.  ``run`` does that for all stages; its
result stays in the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import bpe_automaton, exact_dedup, quality_cnn, simhash, source_mixing
from starforge.llm.common import keep_copies
from starforge.session import checkpoint_root
from starforge.sources.store import TableStore
from starforge.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality network, trained on the labelled ones, scores as good."""
    model = quality_cnn.train_on_labels(docs, read_table(spark, source_dir, "labels"))
    return docs.filter(quality_cnn.quality_score(model, docs) >= quality_cnn.GOOD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group with identical texts: that with the largest id."""
    found = exact_dedup.find_exact_copies(docs)
    return keep_copies(docs, found.select("doc_id", "text_key", F.col("kept").cast("int").alias("copies")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group with close fingerprints: that with the smallest id."""
    found = simhash.find_near_copies(docs).filter("kept").select("doc_id", "text_key", F.lit(1).alias("copies"))
    return keep_copies(docs, found, F.max)  # rows alike in id and text are one document


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return keep_copies(docs, source_mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """doc_id and byte-pair tokens of each document."""
    return bpe_automaton.encode_documents(docs, bpe_automaton.read_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents table.

    Each stage's result is removed once the next one is stored, so at most two copies of the corpus exist.
    """
    store = TableStore(spark, f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = store.replace("documents", stage(spark, docs, source_dir))
        store.remove_outdated(["documents"])
    return docs
