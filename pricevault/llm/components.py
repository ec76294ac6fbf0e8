"""Connected components of a graph whose nodes are longs, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; ``root`` is its component's smallest node.

    Each round hangs every node's larger neighbours under its smallest neighbour, then every
    node under its smallest smaller neighbour, until each component is a star around its
    smallest node. A round works on at most one row per link, its minima are aggregated
    before the shuffle, and its links are checkpointed. NULL nodes and loops are ignored.
    """
    def shape(edges: DataFrame) -> tuple[int, int]:
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(20,0)"))).head()
        return row[0], row[1]

    edges = (links.filter("a <> b")
             .select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
             .distinct().checkpoint())
    before = shape(edges)
    while before[0]:
        both = edges.select(F.col("child").alias("u"), F.col("parent").alias("v")).unionByName(
            edges.select(F.col("parent").alias("u"), F.col("child").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("child"), F.col("m").alias("parent"))
        large = large.distinct()
        least = large.groupBy("child").agg(F.min("parent").alias("m"))
        small = large.join(least, "child").select(
            F.explode(F.array("child", "parent")).alias("child"), F.col("m").alias("parent"))
        edges = small.filter("child <> parent").distinct().checkpoint()
        after = shape(edges)
        if after == before:
            break
        before = after
    stars = edges.groupBy("child").agg(F.min("parent").alias("root"))
    return (stars.select(F.col("child").alias("node"), "root")
            .unionByName(stars.select(F.col("root").alias("node"), "root").distinct()))
