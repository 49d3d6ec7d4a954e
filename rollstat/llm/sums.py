"""Running sums in groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollstat.llm.common import stored


def running_sums(rows: DataFrame, group: str, order: Sequence[str | Column], amount: Column | str,
                 groups: DataFrame | None = None) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the earlier rows of a row's group, and ``total``, that of the group.

    One group may hold most of the rows: the order is cut into slices, which are
    summed apart, and only one sum per group and slice is summed again.  The
    slices are written once, so both sums see the same ones.  ``group`` must not
    be null and ``amount`` must be whole numbers.  Rows that ``order`` can't tell
    apart come in any order.  ``groups`` holds more columns to add by group.
    """
    sliced = stored(rows.repartitionByRange(group, *order).withColumn("slice", F.spark_partition_id()), "slices")
    by_group = Window.partitionBy(group)
    sums = sliced.groupBy(group, "slice").agg(F.sum(amount).alias("sum"))
    starts = sums.select(group, "slice", (F.sum("sum").over(by_group.orderBy("slice")) - F.col("sum")).alias("start"),
                         F.sum("sum").over(by_group).alias("total"))
    if groups is not None:
        starts = starts.join(groups, group)
    earlier = Window.partitionBy(group, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = sliced.withColumn("before", F.coalesce(F.sum(amount).over(earlier), F.lit(0)))
    return inside.join(starts, [group, "slice"]).withColumn("before", F.col("before") + F.col("start")).drop("slice", "start")
