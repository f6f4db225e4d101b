"""Exact deduplication of long documents by content-defined chunk recipes.

Each text is cut into chunks at places that its content sets: at the first
line end after ``SHORTEST`` characters, or after ``LONGEST`` where no line
ends.  A document's recipe is the ordered list of its chunks' identifiers.
Equal recipes mean equal texts, so documents are compared by a few numbers for
each and a long text is read once and never shuffled.

A chunk's identifier is a 64-bit hash.  It is verified: all chunks are
deduplicated by identifier, and where one identifier stands for several
contents (told apart by SHA-256), those chunks go by their digest instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import cut_lineage, text_key, text_or_empty

SHORTEST, LONGEST = 1024, 8192


def chunk_recipes(documents: DataFrame, shortest: int = SHORTEST, longest: int = LONGEST) -> DataFrame:
    """doc_id, text_key, row_id, text_sha256 and recipe (one identifier for each chunk), one row for each document."""
    cut = rf"(?s).{{{shortest},{longest}}}?\n|.{{1,{longest}}}"
    chunks = F.regexp_extract_all(text_or_empty(), F.lit(cut), F.lit(0))
    pieces = F.transform(chunks, lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")))
    read = cut_lineage(documents.select(
        "doc_id", text_key().alias("text_key"), F.monotonically_increasing_id().alias("row_id"),
        F.sha2(text_or_empty(), 256).alias("text_sha256"), pieces.alias("pieces")))
    contents = (read.select(F.explode("pieces").alias("p")).groupBy("p.id")
                .agg(F.min("p.digest").alias("least"), F.max("p.digest").alias("greatest")))
    # Pairs of contents with one 64-bit hash: none is expected below billions of chunks.
    doubtful = [row["id"] for row in contents.filter("least != greatest").select("id").collect()]
    name = F.transform("pieces", lambda p: F.when(p["id"].isin(doubtful), F.hex(p["digest"]))
                       .otherwise(F.hex(p["id"])) if doubtful else p["id"])
    return read.select("doc_id", "text_key", "row_id", "text_sha256", name.alias("recipe"))


def find_exact_copies(documents: DataFrame) -> DataFrame:
    """Group documents with identical texts; the largest doc_id of each group stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256 and text_key, one row
    for each document.  A NULL text counts as empty.  A NULL doc_id loses to any
    other.  Of rows that also agree in doc_id, one stays.  An empty table gives
    an empty result; other columns are ignored.
    """
    recipes = chunk_recipes(documents)
    groups = cut_lineage(recipes.groupBy(F.col("recipe").alias("_recipe")).agg(
        F.max(F.struct("doc_id", "row_id")).alias("_stays"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1"))
    # Read back, the groups are a shuffle of their own, so that Spark can split a hot recipe's documents.
    met = recipes.join(groups, F.col("recipe") == F.col("_recipe"), "left")
    return met.select(
        "doc_id", F.when(F.col("_recipe").isNull(), F.col("doc_id")).otherwise(F.col("_stays.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("row_id") == F.col("_stays.row_id"), F.lit(True)).alias("kept"), "text_sha256", "text_key")
