"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityvoice.session import shared_root


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node that it reaches.

    Nodes are numbers or texts. Each round hangs every node's neighbours onto
    the smallest of them, first the larger ones, then the smaller ones, until
    nothing moves. Links of a node with itself count for nothing.
    """
    shared_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        edges = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        least = edges.groupBy("high").agg(F.min("low").alias("root"))
        hung = edges.join(least, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        edges = hung.union(least.select("high", F.col("root").alias("low"))).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(edges.select("low", "low").distinct())
