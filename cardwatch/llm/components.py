"""Connected components of a large undirected graph, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.text import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each round sends every node the smallest label among its neighbours and then
    the label of that label, so distances to the smallest node shrink by more than
    half on long chains.  Rounds end when no label changes.  ``edges`` is computed once, so
    both directions of an edge are there even if another run would find other edges.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = checkpointed(edges.select(F.explode(ways).alias("way")).select("way.a", "way.b").distinct())
    labels = checkpointed(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")))
    while True:
        offered = (
            both.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("label").alias("offered"))
        )
        lower = labels.join(offered, "a").select("a", "label", F.least("label", "offered").alias("near"))
        jumps = labels.select(F.col("a").alias("near"), F.col("label").alias("far"))
        moved = checkpointed(
            lower.join(jumps, "near", "left").select("a", "label", F.least("near", "far").alias("next"))
        )
        changed = moved.filter("next < label").limit(1).count()
        labels = moved.select("a", F.col("next").alias("label"))
        if not changed:
            return labels.select(F.col("a").alias("node"), F.col("label").alias("component"))
