"""SQL over named frames and typed catalog tables."""

from __future__ import annotations


def test_sql_over_named_frames(spark):
    from quarry.sources.sql import sql
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id int, name string")
    b = spark.createDataFrame([(1, 10), (1, 5)], "customer_id int, amount int")
    got = sql(spark, "SELECT name, sum(amount) AS s FROM Cust JOIN ords ON id = customer_id GROUP BY name",
              cust=a, ords=b).collect()
    assert [tuple(r) for r in got] == [("x", 15)]


def test_create_empty_table(spark):
    from quarry.sinks.tables import append_rows, create_table
    name = create_table(spark, "scratch_tests", "passengers",
                        "passenger_id int, survived int, fare double")
    assert spark.table(name).count() == 0
    append_rows(spark, name, spark.createDataFrame([(90.0, 1, 1001)], "fare double, survived int, passenger_id int"))
    assert [tuple(r) for r in spark.table(name).collect()] == [(1001, 1, 90.0)]
