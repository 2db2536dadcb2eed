"""Graph operators: degrees from adjacency lines and breadth-first search.

Search runs one join per hop. The edges are written once and each new frontier
is written beside them in the shared folder, so the links are parsed once and a
lost executor re-reads the last hop instead of recomputing all earlier ones. The search
stops at an empty frontier or the hop limit; visited nodes are removed with
an anti join, so cycles cannot loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_path
from quarry.sinks.files import materialize


def adjacency_tokens(lines: DataFrame, value: str = "value") -> DataFrame:
    """``tokens`` array of each adjacency line: space-separated, empty pieces
    ignored; lines with no token drop."""
    return (lines.select(F.regexp_extract_all(F.col(value), F.lit("[^ ]+"), 0).alias("tokens"))
            .where(F.size("tokens") > 0))


def degrees(lines: DataFrame, value: str = "value") -> DataFrame:
    """``node_id, degree``: tokens minus one per line, summed per head id
    (repeated neighbours count each time)."""
    tok = adjacency_tokens(lines, value)
    return (tok.select(F.get("tokens", 0).try_cast("bigint").alias("node_id"),
                       (F.size("tokens") - 1).alias("d"))
            .where(F.col("node_id").isNotNull())
            .groupBy("node_id").agg(F.sum("d").cast("bigint").alias("degree")))


def undirected_edges(lines: DataFrame, value: str = "value") -> DataFrame:
    """Distinct ``src, dst`` in both directions; self-links dropped."""
    tok = adjacency_tokens(lines, value)
    pairs = (tok.select(F.get("tokens", 0).try_cast("bigint").alias("a"),
                        F.explode(F.slice("tokens", 2, F.size("tokens"))).alias("b_text"))
             .select("a", F.col("b_text").try_cast("bigint").alias("b"))
             .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))))
    both = (pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))))
    return both.distinct()


def hops_from(sources: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """``source, node_id, hops`` for every node within ``max_hops`` of each source (column ``node_id``
    of ``sources``), itself with 0. All searches advance together, one join per hop.

    Each frontier stays on the left of the join, where a node with very many links is split."""
    spark = edges.sparkSession
    base = fresh_path(spark, "hop_distances")
    edges = materialize(edges, f"{base}/edges")
    start = sources.select(F.col("node_id").alias("source"), "node_id", F.lit(0).alias("hops")).distinct()
    visited = frontier = materialize(start, f"{base}/hop-0")
    for hop in range(1, max_hops + 1):
        reached = (edges.join(frontier, edges["src"] == frontier["node_id"])
                   .select("source", F.col("dst").alias("node_id")).distinct()
                   .join(visited.select("source", "node_id"), ["source", "node_id"], "left_anti"))
        frontier = materialize(reached.withColumn("hops", F.lit(hop)), f"{base}/hop-{hop}")
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier)
    return visited


def hop_distances(spark: SparkSession, edges: DataFrame, source: int, max_hops: int) -> DataFrame:
    """``node_id, hops`` for every node within ``max_hops`` of ``source``."""
    start = spark.range(1).select(F.lit(source).cast("bigint").alias("node_id"))
    return hops_from(start, edges, max_hops).drop("source")


def distance_bounds(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``least`` and ``most`` to the pairs ``a, b``: bounds on their distance from the distances
    ``hub_id, node_id, hops`` of both to common hubs. Null if no hub reaches both."""
    to_a = index.select("hub_id", F.col("node_id").alias("a"), F.col("hops").alias("hops_a"))
    to_b = index.select("hub_id", F.col("node_id").alias("b"), F.col("hops").alias("hops_b"))
    bounds = (pairs.select("a", "b").distinct().join(to_a, "a").join(to_b, ["hub_id", "b"]).groupBy("a", "b")
              .agg(F.max(F.abs(F.col("hops_a") - F.col("hops_b"))).alias("least"),
                   F.min(F.col("hops_a") + F.col("hops_b")).alias("most")))
    return pairs.join(bounds, ["a", "b"], "left")


def pair_distances(pairs: DataFrame, edges: DataFrame, index: DataFrame, max_hops: int) -> DataFrame:
    """``a, b, hops`` of each pair, null beyond ``max_hops``. Where the bounds from the hubs in ``index``
    meet, they are the answer; only the other pairs are searched, all together."""
    spark = edges.sparkSession
    bounded = materialize(distance_bounds(pairs, index).withColumn("least", F.when(F.col("a") == F.col("b"), 0).otherwise(
        F.greatest("least", F.lit(1)))).withColumn("most", F.when(F.col("a") == F.col("b"), 0).otherwise(F.col("most"))),
        fresh_path(spark, "pair_bounds"))
    open_pairs = bounded.where("most is null or least < most")
    found = hops_from(open_pairs.select(F.col("a").alias("node_id")), edges, max_hops).select(
        F.col("source").alias("a"), F.col("node_id").alias("b"), F.col("hops").alias("found"))
    known = F.when(F.col("least") == F.col("most"), F.col("most")).otherwise(F.col("found"))
    return bounded.join(found, ["a", "b"], "left").select("a", "b", F.when(known <= max_hops, known).alias("hops"))


def node_ids(lines: DataFrame, value: str = "value") -> DataFrame:
    """Distinct ``node_id`` of all ids in adjacency lines, with or without neighbours."""
    tokens = adjacency_tokens(lines, value).select(F.explode("tokens").alias("token"))
    return (tokens.select(F.col("token").try_cast("bigint").alias("node_id"))
            .where(F.col("node_id").isNotNull()).distinct())


def influence(nodes: DataFrame, edges: DataFrame, follow: float = 0.85, tolerance: float = 5e-4,
              steps: int = 4) -> DataFrame:
    """``node_id, score``: the share of time a walker spends at each node that follows a
    random edge with probability ``follow`` and otherwise, or at a node without edges, jumps
    to any node. ``edges`` holds each undirected edge in both directions.

    Every node without edges has the same score, known from their number alone. For the
    others the search refines score / degree: a step averages it over the neighbours, which
    shrinks the largest error by ``follow`` at least. That bounds the error left after the last
    change, and the search ends once it is below ``tolerance`` of the smallest value.
    ``steps`` are run between two writes.
    """
    spark = edges.sparkSession
    base = fresh_path(spark, "influence")
    edges = materialize(edges, f"{base}/edges")
    degree = materialize(edges.groupBy(F.col("src").alias("node_id")).agg(F.count(F.lit(1)).alias("degree")),
                         f"{base}/degree")
    n, linked, n_edges = nodes.count(), degree.count(), edges.count()
    jump = (1 - follow) / n / (1 - follow * (n - linked) / n) if n else 0.0
    alone = nodes.join(degree, "node_id", "left_anti").select("node_id", F.lit(jump).alias("score"))
    if not n_edges:
        return alone
    start = (1 - (n - linked) * jump) / n_edges
    values = degree.withColumns({"value": F.lit(start), "change": F.lit(0.0)})
    left, least, turn = 1.0, 0.0, 0
    while left > tolerance * least:
        for _ in range(steps):
            around = (edges.join(values.select(F.col("node_id").alias("dst"), "value"), "dst")
                      .groupBy(F.col("src").alias("node_id")).agg(F.sum("value").alias("around")))
            value = (F.lit(jump) + follow * F.col("around")) / F.col("degree")
            values = values.join(around, "node_id").select(
                "node_id", "degree", value.alias("value"), F.abs(value - F.col("value")).alias("change"))
        values = materialize(values, f"{base}/values-{turn}")
        change, least = values.agg(F.max("change"), F.min("value")).first()
        left, turn = change * follow / (1 - follow), turn + 1
    return values.select("node_id", (F.col("value") * F.col("degree")).alias("score")).unionByName(alone)
