"""Connected components of a table of links, by alternating star contractions.

Every step is a grouped minimum, combined on the map side, and a join, so a node with very
many links is reduced in each input partition and no component is gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_risk.llm.scratch import Scratch


def _state(links: DataFrame) -> tuple:
    """Count and order-free digest of the links, to see whether a step changed them."""
    h = F.xxhash64("node", "root")
    return tuple(links.agg(F.count("*"), F.bit_xor(h), F.sum(F.col("node") % 1_000_003)).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.select("node", "root").unionAll(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    return both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.where("node != root").unionAll(least.select("node", F.col("least").alias("root"))).distinct()


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """For links ``(a, b)`` of integer nodes, each linked node with its component's smallest node.

    Returns ``node, root`` without the roots themselves. Null ends and self-links are ignored.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    stars, state = scratch.store(ordered, "links"), None
    while (now := _state(stars)) != state and now[0]:
        state = now
        stars = scratch.store(_small_star(_large_star(stars)), "links")
    return stars
