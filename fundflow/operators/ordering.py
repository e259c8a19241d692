"""Global row positions without funnelling the data through one partition.

``row_number()`` over an unpartitioned window moves every row into a single
task. ``with_position`` instead range-sorts the frame across partitions,
checkpoints the sorted result so its partition contents are fixed, counts the
rows of each partition, and adds each row's offset within its partition to the
running count of the partitions before it. Only the per-partition counts (one
row per partition) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.sources.storage import checkpointed

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds a 1-based ``long`` position following ``order`` (which should be a total order)."""
    ordered = checkpointed(df.orderBy(*order))
    tagged = ordered.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _PARTITION_SHIFT)
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("long"))
    return out.drop("_pid", "_mid", "_offset")


def with_sum_before(df: DataFrame, order: str, amount: str, name: str) -> DataFrame:
    """Adds the sum of ``amount`` over all rows with a smaller ``order``, a column without repeats.

    Works like ``with_position``: each partition of the sorted rows adds up its own, and gets
    the total of the partitions before it.
    """
    tagged = checkpointed(df.orderBy(order)).withColumn("_pid", F.spark_partition_id())
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = tagged.groupBy("_pid").agg(F.sum(amount).alias("_total"))
    offsets = totals.select("_pid", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    local = F.sum(amount).over(Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    summed = tagged.withColumn(name, F.coalesce(local, F.lit(0))).join(F.broadcast(offsets), "_pid")
    return summed.withColumn(name, F.col(name) + F.col("_offset")).drop("_pid", "_offset")
