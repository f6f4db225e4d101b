"""Reachability over a parent link (employee -> manager), level by level.

A breadth-first walk: each round joins the newest frontier of (node,
ancestor, depth) pairs to the edge table to step one level up, and keeps only
pairs not reached before, so every pair gets its shortest depth and cycles end
the walk instead of repeating rows.  Rounds are Spark joins; the loop on the
driver only asks whether the new frontier is empty.  Each round's result is
checkpointed to the shared folder so the plan does not grow with the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import checkpoint_root


def ancestors(edges: DataFrame, child: str = "emp_id", parent: str = "mgr_id",
              ancestor: str = "ancestor_id") -> DataFrame:
    """All (child, ancestor, depth) pairs reachable over ``edges``, depth = shortest chain.

    ``edges`` holds (child, parent) rows; NULL parents and repeats are ignored.
    The walk ends by itself, at any depth: a round keeps only new pairs.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.select(F.col(child).alias("_c"), F.col(parent).alias("_p"))
             .filter(F.col("_c").isNotNull() & F.col("_p").isNotNull()).distinct()
             .checkpoint(eager=True))
    found = new = links.select(F.col("_c").alias(child), F.col("_p").alias(ancestor), F.lit(1).alias("depth"))
    depth = 1
    while not new.isEmpty():
        depth += 1
        step = new.join(links, F.col(ancestor) == F.col("_c")).select(child, F.col("_p").alias(ancestor)).distinct()
        new = (step.join(found.select(child, ancestor), [child, ancestor], "left_anti")
               .select(child, ancestor, F.lit(depth).alias("depth"))
               .checkpoint(eager=True))
        found = found.unionByName(new)
    return found
