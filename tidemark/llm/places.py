"""Places of rows in an order, for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import written


def numbered(rows: DataFrame, group: Column, order: list[Column], value: Column) -> DataFrame:
    """``grp``, ``place``, ``members`` and ``value``: each row's place from 0 in its group, and the group's size.

    Groups and order columns may be null; nulls come first. Rows are sorted by ranges, so a
    group with most of all rows spreads over many tasks; only the number of rows that each
    task got of each group is summed up in one place. Rows equal in all order columns get
    their places in any order.
    """
    keys = [f"_{i}" for i in range(len(order))]
    named = rows.select(group.alias("grp"), *[c.alias(k) for k, c in zip(keys, order, strict=True)], value.alias("value"))
    ranged = named.repartitionByRange("grp", *keys).sortWithinPartitions("grp", *keys)
    ranged = ranged.select("grp", "value", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at"))
    ranged = written(ranged, "ordered_rows")
    runs = ranged.groupBy("grp", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    in_group = Window.partitionBy("grp")
    earlier = F.sum("n").over(in_group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        F.col("grp").alias("run_grp"), F.col("task").alias("run_task"), "first", F.coalesce(earlier, F.lit(0)).alias("before"), F.sum("n").over(in_group).alias("members")
    )
    joined = ranged.join(runs, F.col("grp").eqNullSafe(F.col("run_grp")) & (F.col("task") == F.col("run_task")))
    return joined.select("grp", (F.col("at") - F.col("first") + F.col("before")).alias("place"), "members", "value")
