"""Global row positions and per-group row numbers without a single-task sort.

``Window.orderBy(...)`` with no partition moves every row into one task, and
``Window.partitionBy(key)`` moves a hot key's rows into one task. Both are
avoided here:

* ``with_positions`` range-partitions the rows on the ordering, sorts inside
  each range, numbers rows within each range and adds the row count of all
  earlier ranges. The per-range counts are one row per partition, so that
  table has a proven size bound and is broadcast.
* ``with_group_numbers`` turns global positions into 1-based numbers within a
  group: the first position of each group is found per (range, group) and
  then per group from those partial minima, and is joined back on
  (range, group), a key that spreads even a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import fresh_path
from quarry.sinks.files import materialize

_PID = "_range_id"
_LOCAL = "_local_id"


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_positions(df: DataFrame, order: list[Column], position: str = "position",
                   partitions: int | None = None, keep_range_id: bool = False,
                   total: str | None = None) -> DataFrame:
    """Add the 0-based position of each row in the total ``order``.

    Rows that compare equal on ``order`` receive distinct, adjacent positions
    in an unspecified order, so ``order`` should cover every column whose
    value matters. With ``total`` set, the table's row count is added too.
    """
    n = _partition_count(df, partitions)
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id()))
    # Counts and rows must see the same ranges: their borders come from a sample, so
    # two evaluations could cut the rows differently.
    ranged = materialize(ranged, fresh_path(df.sparkSession, "row_positions"))
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off"),
                            F.sum("_cnt").over(Window.partitionBy(F.lit(0))).alias("_tot"))
    # The local id is (partition id << 33) + index within the partition.
    local_index = F.col(_LOCAL) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    out = (ranged.join(F.broadcast(offsets), _PID)
           .withColumn(position, F.col("_off") + local_index)
           .drop("_off", _LOCAL))
    out = out.withColumnRenamed("_tot", total) if total else out.drop("_tot")
    return out if keep_range_id else out.drop(_PID)


def with_group_numbers(df: DataFrame, group: list[str], order: list[Column],
                       number: str = "number", partitions: int | None = None) -> DataFrame:
    """Add the 1-based number of each row within its ``group`` by ``order``.
    A null group value is a group of its own (joins compare null-safely)."""
    group_cols = [F.col(g) for g in group]
    positioned = with_positions(df, group_cols + list(order), "_pos", partitions,
                                keep_range_id=True)
    partial = positioned.groupBy(_PID, *group).agg(F.min("_pos").alias("_pmin"))
    firsts = partial.groupBy(*group).agg(F.min("_pmin").alias("_first"))
    f = firsts.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], "_first")
    starts = partial.join(f, [partial[g].eqNullSafe(f[f"_g{i}"]) for i, g in enumerate(group)])
    starts = starts.select(F.col(_PID).alias("_spid"),
                           *[F.col(g).alias(f"_s{i}") for i, g in enumerate(group)], "_first")
    cond = [positioned[_PID] == starts["_spid"]] + [
        positioned[g].eqNullSafe(starts[f"_s{i}"]) for i, g in enumerate(group)]
    return (positioned.join(starts, cond)
            .withColumn(number, (F.col("_pos") - F.col("_first") + 1).cast("bigint"))
            .drop("_pos", "_first", "_spid", _PID, *[f"_s{i}" for i in range(len(group))]))
