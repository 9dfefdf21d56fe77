"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.scratch import release, save


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node that it reaches.

    Each round links a node's neighbours to the smallest of them, first the
    larger neighbours and then the smaller ones, until only stars are left.
    Minima are taken before the shuffle and joined back, so a node with very
    many edges is spread over tasks. Rounds grow with the logarithm of the
    longest path. Returns ``node`` and ``component``; nodes without an edge to
    another node are left out."""
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = save(edges.where("a != b").select(larger, smaller).distinct())
    seen = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        spread = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        spread = spread.distinct()
        least = spread.groupBy("a").agg(F.min("b").alias("least"))
        kept = spread.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        after = save(kept.unionByName(least.withColumnRenamed("least", "b")).distinct())
        release(now)
        now = after
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
