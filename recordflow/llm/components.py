"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from recordflow.runtime import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest reachable node) for every node of ``edges`` (``a``, ``b``).

    Each pass links the larger neighbours of every node to its smallest neighbour, then the
    smaller ones likewise, which turns any graph into stars in logarithmically many passes.
    Edges stay distributed; each pass is cut off by a checkpoint in the shared folder.
    """
    edges = reliable_checkpoint(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(least, "a")
        edges = reliable_checkpoint(joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                                    .union(least).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("node", F.col("node").alias("root")))
