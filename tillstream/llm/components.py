"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.storage import free_finished, stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node of its component.

    Each round hangs larger neighbours on a node's smallest neighbour, then smaller ones (large-star and
    small-star).  The rounds needed grow with the logarithm of the longest path.  A node's neighbours are only
    ever reduced to their minimum, never gathered, so a node with a third of all links is no burden.
    """
    both = links.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
    tree = stored(both.distinct(), "components")
    state = _state(tree)
    while True:
        ways = tree.union(tree.select(F.col("u").alias("v"), F.col("v").alias("u")))
        low = ways.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        large = ways.where("u > v").join(low, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        low = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (large.join(low, "v").where("u != m").select(F.col("u").alias("v"), F.col("m").alias("u"))
                 .union(low.select("v", F.col("m").alias("u"))).distinct())
        tree = stored(small, "components")
        free_finished(tree.sparkSession)
        before, state = state, _state(tree)
        if state == before:
            roots = tree.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct()
            return tree.select(F.col("v").alias("node"), F.col("u").alias("root")).union(roots)


def _state(tree: DataFrame) -> tuple:
    return tuple(tree.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())
