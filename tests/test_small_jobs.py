"""Members, wallet, feed and character jobs against their SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.operators.graph import hop_distances
from quarry.operators.windows import neighbour_values
from quarry.plans import wallet


def test_bfs_cycle_and_unreachable(spark):
    # Made-up graph: a 4-cycle, a tail, and an isolated pair.
    e = [(1, 2), (2, 3), (3, 4), (4, 1), (4, 5), (8, 9)]
    edges = spark.createDataFrame(e + [(b, a) for a, b in e], "src long, dst long")
    got = dict(hop_distances(spark, edges, 1, 10).collect())
    assert got == {1: 0, 2: 1, 4: 1, 3: 2, 5: 2}
    assert dict(hop_distances(spark, edges, 1, 1).collect()) == {1: 0, 2: 1, 4: 1}
    assert dict(hop_distances(spark, edges, 77, 10).collect()) == {77: 0}


def test_neighbour_values_cross_day_borders(spark):
    d1, d2, d4 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 4)
    # Made-up transactions: two days apart, a null amount in the middle.
    rows = [(1, "a", d1, 5), (2, "a", d1, None), (3, "a", d2, 7), (4, "a", d4, 1), (5, "b", d2, 3)]
    df = spark.createDataFrame(rows, "txn_id long, account string, txn_date date, amount int")
    got = {r.txn_id: (r.prev_value, r.next_value) for r in
           neighbour_values(df, "account", "txn_date", "txn_id", "amount").collect()}
    assert got == {1: (None, None), 2: (5, 7), 3: (None, 1), 4: (7, None), 5: (None, None)}


def test_neighbour_values_with_block_buckets(spark):
    from pyspark.sql import functions as F
    d = dt.date(2026, 1, 1)
    # Made-up transactions: one account, one day, ids spread over three blocks.
    rows = [(i, "a", d, i * 10) for i in (1, 2, 5, 6, 9)]
    df = spark.createDataFrame(rows, "txn_id long, account string, txn_date date, amount int")
    df = df.withColumn("_bucket", F.struct(F.col("txn_date").alias("d"),
                                           F.floor(F.col("txn_id") / 4).alias("b")))
    got = {r.txn_id: (r.prev_value, r.next_value) for r in
           neighbour_values(df, "account", "_bucket", "txn_id", "amount").collect()}
    assert got == {1: (None, 20), 2: (10, 50), 5: (20, 60), 6: (50, 90), 9: (60, None)}


def test_neighbour_values_keep_null_keys(spark):
    d = dt.date(2026, 1, 1)
    # Made-up rows: two rows with no account.
    rows = [(1, None, d, 4), (2, None, d, 6), (3, "a", d, 1)]
    df = spark.createDataFrame(rows, "txn_id long, account string, txn_date date, amount int")
    got = {r.txn_id: (r.prev_value, r.next_value) for r in
           neighbour_values(df, "account", "txn_date", "txn_id", "amount").collect()}
    assert got == {1: (None, 6), 2: (4, None), 3: (None, None)}
