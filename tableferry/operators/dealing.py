"""Dealing sized items out to batches of about equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Groups whose sizes are added up apart, so that no task orders all items.
GROUPS = 1024


def deal_evenly(items: DataFrame, item: str, size: str, batches: int) -> DataFrame:
    """The items with their ``batch``, from 1 to ``batches``.

    Items are laid end to end in a fixed order and cut at equal distances, so a
    batch exceeds its share by less than one item.  ``item`` must be unique and
    ``size`` not negative.
    """
    grouped = items.withColumn("_group", F.pmod(F.xxhash64(item), F.lit(GROUPS)))
    # one row per group
    earlier = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sums = grouped.groupBy("_group").agg(F.sum(size).alias("_sum"))
    offsets = sums.select(
        "_group", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"), F.sum("_sum").over(Window.partitionBy()).alias("_total")
    )
    inside = Window.partitionBy("_group").orderBy(item).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_offset") + F.coalesce(F.sum(size).over(inside), F.lit(0))
    # where nothing has a size, groups decide
    place = F.when(F.col("_total") > 0, F.floor(start.cast("decimal(38,0)") * batches / F.col("_total"))).otherwise(F.col("_group") % batches)
    batch = (F.least(place, F.lit(batches - 1)) + 1).cast("int")
    return grouped.join(F.broadcast(offsets), "_group").select(*items.columns, batch.alias("batch"))
