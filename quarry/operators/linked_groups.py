"""Groups of members that share keys, directly or through other members.

Every member starts as its own root. A round gives it the smallest root that any member
sharing a key with it has, hands the same root to its old root, and then follows roots
one step further. Chains thus shorten by a factor each round, so even a very long one takes
few rounds. Only minima are computed and joined, so a key that very many members
share is never gathered in one task. Every round joins tables of similar size, so none of them
is broadcast: that would pass each one through the driver, round after round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_path
from quarry.sinks.files import materialize


def linked_groups(links: DataFrame, member: str, key: str) -> DataFrame:
    """``member`` and ``root``, the smallest member of its group, for each member that shares a key
    with another. Members without a row here are alone. Null members and keys link nothing."""
    base = fresh_path(links.sparkSession, "linked_groups")
    links = links.select(F.col(member).alias("member"), F.col(key).alias("key")).na.drop().distinct()
    shared = links.groupBy("key").count().where("count > 1")
    links = materialize(links.join(shared.hint("merge"), "key", "left_semi"), f"{base}/links")
    roots = materialize(links.select("member", F.col("member").alias("root")).distinct(), f"{base}/roots-0")
    turn = 0
    while True:
        turn += 1
        seen = links.join(roots.hint("merge"), "member")
        offers = seen.join(seen.groupBy("key").agg(F.min("root").alias("least")).hint("merge"), "key")
        nearer = materialize(offers.select("member", "least").union(offers.select("root", "least"))
                             .groupBy("member").agg(F.min("least").alias("root")), f"{base}/nearer-{turn}")
        beyond = nearer.select(F.col("member").alias("root"), F.col("root").alias("next"))
        moved = materialize(nearer.join(beyond.hint("merge"), "root").select("member", F.col("next").alias("root")),
                            f"{base}/roots-{turn}")
        if moved.join(roots.hint("merge"), ["member", "root"], "left_anti").isEmpty():
            return moved.select(F.col("member").alias(member), "root")
        roots = moved
