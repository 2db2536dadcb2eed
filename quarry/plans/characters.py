"""Character co-appearance graph jobs: degrees, least and most connected
named characters, hop distances and degrees of separation.

Inputs: ``character_links(value)`` adjacency lines (head id then the ids seen
with it) and ``character_names(node_id, name)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import degrees, hop_distances, hops_from, influence, node_ids, undirected_edges
from quarry.session import fresh_path
from quarry.sinks.files import materialize
from quarry.sources.tables import read_table


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "character_links")


def character_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree of each head id, summed over the lines it heads."""
    return degrees(_links(spark, data_dir))


_DEGREES_SQL = """WITH t AS (SELECT regexp_extract_all(value, '[^ ]+') AS tok FROM character_links),
deg AS (SELECT TRY_CAST(tok[1] AS BIGINT) AS node_id, CAST(sum(len(tok) - 1) AS BIGINT) AS degree
        FROM t WHERE len(tok) > 0 AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL GROUP BY 1)
"""
CHARACTER_DEGREES_SQL = _DEGREES_SQL + "SELECT node_id, degree FROM deg"


def _at_extreme(spark: SparkSession, data_dir: str, lowest: bool) -> DataFrame:
    deg = character_degrees(spark, data_dir)
    extreme = deg.agg(F.min("degree") if lowest else F.max("degree")).scalar()
    names = read_table(spark, data_dir, "character_names").select("node_id", "name")
    return deg.where(F.col("degree") == extreme).join(names, "node_id").select(
        "node_id", "name", "degree")


def least_connected_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named heads at the minimum degree; the minimum is taken over all heads
    before names are attached, so the result may be empty."""
    return _at_extreme(spark, data_dir, lowest=True)


def most_connected_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named heads at the maximum degree over all heads."""
    return _at_extreme(spark, data_dir, lowest=False)


LEAST_CONNECTED_CHARACTERS_SQL = _DEGREES_SQL + """
SELECT d.node_id, n.name, d.degree FROM deg d JOIN character_names n ON d.node_id = n.node_id
WHERE d.degree = (SELECT min(degree) FROM deg)
"""
MOST_CONNECTED_CHARACTERS_SQL = LEAST_CONNECTED_CHARACTERS_SQL.replace("min(degree)", "max(degree)")


def _default_source(spark: SparkSession, data_dir: str) -> int:
    """Smallest head id: a deterministic default starting character."""
    return character_degrees(spark, data_dir).agg(F.min("node_id")).first()[0]


def character_hop_distances(spark: SparkSession, data_dir: str, source: int | None = None,
                            max_hops: int = 10) -> DataFrame:
    """Least hop count from ``source`` (default: the smallest head id) to each
    character reachable within ``max_hops``, the source itself at 0."""
    if source is None:
        source = _default_source(spark, data_dir)
    return hop_distances(spark, undirected_edges(_links(spark, data_dir)), source, max_hops)


def degrees_of_separation(spark: SparkSession, data_dir: str, source: int | None = None,
                          target: int | None = None, max_hops: int = 10) -> DataFrame:
    """One row: least hops between ``source`` and ``target`` (defaults: the
    smallest and largest head ids), 0 when equal, null beyond ``max_hops``."""
    if source is None:
        source = _default_source(spark, data_dir)
    if target is None:
        target = character_degrees(spark, data_dir).agg(F.max("node_id")).first()[0]
    dist = character_hop_distances(spark, data_dir, source, max_hops)
    # A global aggregate always yields one row: the hop count, or null.
    return (dist.where(F.col("node_id") == F.lit(target).cast("bigint"))
            .agg(F.min("hops").cast("int").alias("hops"))
            .select(F.lit(source).cast("bigint").alias("source"),
                    F.lit(target).cast("bigint").alias("target"), "hops"))


_EDGES_SQL = """WITH RECURSIVE t AS (SELECT regexp_extract_all(value, '[^ ]+') AS tok FROM character_links),
pr AS (SELECT TRY_CAST(tok[1] AS BIGINT) AS a, TRY_CAST(unnest(tok[2:]) AS BIGINT) AS b FROM t WHERE len(tok) > 0),
e AS (SELECT DISTINCT a AS src, b AS dst FROM pr WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
      UNION SELECT b, a FROM pr WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b),
src AS (SELECT min(TRY_CAST(tok[1] AS BIGINT)) AS s, max(TRY_CAST(tok[1] AS BIGINT)) AS g FROM t WHERE len(tok) > 0),
bfs(node_id, hops) AS (SELECT s, 0 FROM src
                       UNION SELECT e.dst, bfs.hops + 1 FROM bfs JOIN e ON bfs.node_id = e.src WHERE bfs.hops < 10),
dist AS (SELECT node_id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY node_id)
"""
CHARACTER_HOP_DISTANCES_SQL = _EDGES_SQL + "SELECT node_id, hops FROM dist"
DEGREES_OF_SEPARATION_SQL = _EDGES_SQL + """
SELECT src.s AS source, src.g AS target, dist.hops FROM src LEFT JOIN dist ON dist.node_id = src.g
"""


def character_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every character, in which links from influential ones weigh more. The
    scores sum to 1; characters without a known name have a null one."""
    links = _links(spark, data_dir)
    names = read_table(spark, data_dir, "character_names").select("node_id", "name")
    return (influence(node_ids(links), undirected_edges(links)).join(names, "node_id", "left")
            .select("node_id", "name", "score"))


def character_hub_distances(spark: SparkSession, data_dir: str, k: int = 20, max_hops: int = 10,
                            output: str | None = None) -> DataFrame:
    """Distances of all characters to the ``k`` with the most links, stored at ``output`` (default: a new
    folder) as an index: it bounds the distance between any two characters without a search."""
    lines = _links(spark, data_dir)
    hubs = degrees(lines).orderBy(F.desc("degree"), F.asc("node_id")).limit(k)
    found = hops_from(hubs, undirected_edges(lines), max_hops).withColumnRenamed("source", "hub_id")
    return materialize(found, output or fresh_path(spark, "hub_distances"))


CHARACTER_HUB_DISTANCES_SQL = _EDGES_SQL.rstrip() + """,
deg AS (SELECT TRY_CAST(tok[1] AS BIGINT) AS node_id, sum(len(tok) - 1) AS degree FROM t WHERE len(tok) > 0 GROUP BY 1),
hubs AS (SELECT node_id FROM deg WHERE node_id IS NOT NULL ORDER BY degree DESC, node_id LIMIT 20),
walk(hub_id, node_id, hops) AS (SELECT node_id, node_id, 0 FROM hubs
  UNION SELECT walk.hub_id, e.dst, walk.hops + 1 FROM walk JOIN e ON walk.node_id = e.src WHERE walk.hops < 10)
SELECT hub_id, node_id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY 1, 2
"""
