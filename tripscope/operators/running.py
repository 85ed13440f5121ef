"""The highest point of a running sum, computed in parallel.

A day of changes is cut into hours. Each hour is summed on its own and remembers its total and its highest point;
24 such rows then give the highest point of the day. So the work of a very busy place is
spread over many tasks, and every change is shuffled once, to the task of its hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_peak(changes: DataFrame, keys: Sequence[str], time: str, change: str) -> DataFrame:
    """(keys, date, peak, peak_start, added, removed): the largest value that the sum of ``change`` since midnight reaches, and when first.

    ``added`` and ``removed`` are the sums of the day's positive and of its negative changes, both without sign.
    All changes of one instant take effect together. Null keys form a group of their own; rows need a time.
    """
    hour = F.date_trunc("HOUR", "at").cast("timestamp_ntz")
    # Dealt out by the expression, so that the hour itself need not be shuffled.
    moved = changes.select(*keys, F.col(time).alias("at"), F.col(change).alias("change")).repartition(*keys, hour).withColumn("hour", hour)
    # A range frame takes in all rows of the same instant.
    so_far = F.sum("change").over(Window.partitionBy(*keys, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    highest = F.max(F.struct(F.col("sum").alias("sum"), F.timestamp_diff("MICROSECOND", F.col("at"), F.col("hour")).alias("early"), "at"))
    added = F.sum(F.greatest("change", F.lit(0))).alias("added")
    hours = moved.withColumn("sum", so_far).groupBy(*keys, "hour").agg(F.sum("change").alias("total"), added, highest.alias("top"))
    days = hours.select(*keys, F.to_date("hour").alias("date"), "total", "added", "top.sum", "top.at")
    earlier_hours = Window.partitionBy(*keys, "date").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    peak = F.coalesce(F.sum("total").over(earlier_hours), F.lit(0)) + F.col("sum")
    best = F.max(F.struct("peak", F.timestamp_diff("MICROSECOND", F.col("at"), F.col("date").cast("timestamp_ntz")).alias("early"), "at"))
    sums = [F.sum("added").alias("added"), F.sum(F.col("added") - F.col("total")).alias("removed")]
    return days.withColumn("peak", peak).groupBy(*keys, "date").agg(best.alias("best"), *sums).select(
        *keys, "date", "best.peak", F.col("best.at").alias("peak_start"), "added", "removed")
