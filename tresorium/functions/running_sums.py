"""Running sums over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tresorium.session import checkpointed


def with_running_sum(rows: DataFrame, keys: list[str], order: str, value: str, name: str) -> DataFrame:
    """``rows`` with the sum ``name`` of ``value`` up to and including each row, per ``keys`` in ``order``.

    Rows are cut into ranges of nearly equal size, whatever their keys.  Each range is summed
    up by itself and starts from the totals of the ranges before it; only these totals, one
    for each range and group, are put in order together.  ``order`` must be unique per group.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = checkpointed(rows.repartitionByRange(tasks, *keys, order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(*keys, "_range").agg(F.sum(value).alias("_total")).select(
        *keys, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return ranges.withColumn(name, F.sum(value).over(inside)).join(totals, [*keys, "_range"]) \
        .withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before")
