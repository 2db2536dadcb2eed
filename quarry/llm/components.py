"""Connected components of large link tables.

Rounds of large-star and small-star steps turn every component into a star
around its smallest node. Each step takes minima with a combined aggregate and a
join, so a node with very many links is not gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest of a node and its neighbours: those above the
    node (large star), or those below it and the node itself (small star)."""
    flipped = links.select(F.col("high").alias("low"), F.col("low").alias("high"))
    # ``low`` is the node whose neighbourhood is seen, ``high`` a neighbour.
    around = links.union(flipped) if large else flipped
    least = around.groupBy("low").agg(F.least(F.min("high"), F.col("low")).alias("least"))
    moved = around.join(least, "low")
    if large:
        moved = moved.where("high > low").select(F.col("least").alias("low"), "high")
    else:
        moved = (moved.select(F.col("least").alias("low"), "high")
                 .union(least.select(F.col("least").alias("low"), F.col("low").alias("high"))))
    return moved.where("low < high").distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node either is a root or has one link, to a root."""
    ends = (links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .union(links.select("low", F.lit(0), F.lit(1))))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up + down > 1").count() == 0


def component_roots(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that is
    not itself a root. Loops and repeated links are harmless; null ends are ignored."""
    links = stored(links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("low < high").distinct(),
                   "links")
    while not _all_stars(links):
        links = stored(_star(_star(links, large=True), large=False), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
