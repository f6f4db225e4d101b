"""Connected components of links, for graphs of any shape and with hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import cut_lineage

#: A node's links are dealt over this many tasks where they meet its smallest neighbour.
SALTS = 16


def _to_smallest(links: DataFrame, node: str, other: str, smallest: DataFrame) -> DataFrame:
    """(other, smallest neighbour of node) for each link, with hubs dealt over SALTS tasks."""
    salted = links.withColumn("_salt", F.pmod(F.hash(other), F.lit(SALTS)))
    spread = smallest.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(spread, (F.col(node) == F.col("_node")) & (salted["_salt"] == spread["_salt"])).select(
        F.col(other).alias("high"), F.col("_least").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links``; component is the smallest node reachable.

    ``links`` has two columns of one orderable type; direction, repeats and
    loops don't matter, and links with a NULL end are left out.  Each round
    ties every node's larger neighbours to its smallest one, then its smaller
    ones, until all components are stars (large-star and small-star steps).
    A round is checkpointed, so plans stay short and rounds survive lost executors.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = cut_lineage(links.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        both = edges.union(edges.select("low", "high"))
        least = (both.groupBy(F.col("high").alias("_node")).agg(F.min("low").alias("_least"))
                 .select("_node", F.least("_node", "_least").alias("_least")))
        large = _to_smallest(edges, "low", "high", least).distinct()
        below = large.groupBy(F.col("high").alias("_node")).agg(F.min("low").alias("_least"))
        small = (_to_smallest(large, "high", "low", below).filter("high != low")
                 .union(below.select("_node", "_least")))
        edges = cut_lineage(small.distinct())
    roots = edges.select("low").distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots.select("low", "low"))
