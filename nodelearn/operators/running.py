"""Running totals within groups of any size, without a group ever passing through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, keys: list[str], order: str, values: list[str]) -> DataFrame:
    """Add ``<value>_before`` for each value: its total over the rows of the group with a smaller ``order``.

    ``order`` must be unique within a group. Rows are dealt out by ranges of (keys,
    order). A window adds up each group's rows inside one range; the totals of the
    ranges before it, one small row per range and group, come on top.
    """
    cut = df.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_range", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = cut.groupBy("_range", *keys).agg(*(F.sum(v).alias(v) for v in values))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("_range", *keys, *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values))
    joined = cut.join(offsets, ["_range", *keys])
    totals = [(F.col(f"_{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0))).alias(f"{v}_before") for v in values]
    return joined.select(*df.columns, *totals)
