"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm.corpus import written


def spanning_links(pairs: np.ndarray) -> np.ndarray:
    """Links from each node to the smallest node it is connected with by ``pairs``, within one task."""
    nodes, ends = np.unique(pairs, return_inverse=True)
    ends = ends.reshape(-1, 2)
    root = np.arange(len(nodes))
    while True:
        least = root.copy()
        low = np.minimum(root[ends[:, 0]], root[ends[:, 1]])
        for side in (0, 1):
            np.minimum.at(least, root[ends[:, side]], low)
            np.minimum.at(least, ends[:, side], low)
        least = least[least]
        if (least == root).all():
            break
        root = least
    joined = root != np.arange(len(nodes))
    return np.stack([nodes[joined], nodes[root[joined]]], 1)


def _only_stars(links: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or only larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where("up > 1 OR (up = 1 AND down = 1)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a long, b long``).

    The component is its smallest node. Each round first links every node's
    larger neighbours, then its smaller ones, to the least node it sees, until
    only stars around the least nodes are left. Each round is written, and the
    number of rounds grows with the logarithm of the longest chain.
    """
    links = written(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _only_stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = written(large.union(least.where("least < a")), "links")
        small = large.groupBy("a").agg(F.min("b").alias("least"))
        links = written(large.join(small, "a").select(
            F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a != b").distinct(), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
