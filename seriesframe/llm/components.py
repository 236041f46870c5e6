"""Connected components of a link table, by alternating stars in DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesframe.config import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``u, v`` for every linked node ``u`` but the roots: ``v`` is the smallest node of
    its component.  ``links`` has longs ``u`` and ``v``; its order, repeats and self-links
    don't matter.

    Each round halves the longest chains at least, and its links are written to the shared
    folder, so a lost executor costs a re-read.
    """
    links = materialize(links.where("u <> v").select(F.greatest("u", "v").alias("u"),
                                                     F.least("u", "v").alias("v")).distinct())
    while True:
        roots = links.select(F.col("v").alias("u")).distinct()
        state = links.agg(F.count("*").alias("n"), F.countDistinct("u").alias("nodes")).first()
        if state.n == state.nodes and links.join(roots, "u", "left_semi").isEmpty():
            return links
        links = materialize(_small_star(_large_star(links)))
