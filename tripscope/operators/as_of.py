"""As-of join: give each fact the latest reading at or before its time, however old.

Time is cut into hours. For every hour from the first reading to the last, a lookup row holds the readings within it
and the last one before it. A fact then needs one equi-join on its hour and a short search, so facts
are neither sorted nor shuffled while the lookup is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.operators.joins import SERIES_BROADCAST_ROWS, bounded_broadcast
from tripscope.operators.series import latest_per_key

RANGE_HOURS = 1000


def _hour(ts: Column | str) -> Column:
    """Whole hours since 1970 on the wall clock; it never falls as time goes on."""
    return F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def next_hour(hours: DataFrame) -> DataFrame:
    """(hour, next): each distinct hour with the next larger one, null for the last.

    Hours are sorted within ranges of ``RANGE_HOURS``; only the first one of each range meets in one task.
    """
    hours = hours.select("hour", F.floor(F.col("hour") / RANGE_HOURS).alias("range"))
    later = hours.groupBy("range").agg(F.min("hour").alias("first")).select("range", F.lead("first").over(Window.orderBy("range")).alias("later"))
    within = F.lead("hour").over(Window.partitionBy("range").orderBy("hour"))
    return hours.withColumn("within", within).join(later, "range").select("hour", F.coalesce("within", "later").alias("next"))


def latest_reading(facts: DataFrame, fact_time: str, readings: DataFrame, reading_time: str, order: Sequence[str],
                   columns: dict[str, str], max_rows: int = SERIES_BROADCAST_ROWS) -> DataFrame:
    """``facts`` with ``columns`` (reading column: output name) of the latest reading at or before ``fact_time``.

    Every fact is kept once; one before the first reading, or without a time, gets nulls. Of several readings at one time the one with the
    greatest ``order`` wins. A null value of the reading is not filled from an older one.
    """
    values = [c for c in columns if c != reading_time]
    known = latest_per_key(readings.where(F.col(reading_time).isNotNull()).select(F.col(reading_time).alias("at"), *values, *(c for c in order if c not in values)), ["at"], order)
    known = known.select(_hour(F.col("at")).alias("hour"), F.struct("at", *values).alias("reading"))
    ends = known.groupBy("hour").agg(F.max_by("reading", "reading.at").alias("reading"))
    # The last reading of an hour also serves all hours up to the next one with readings; the very last serves one more, for all later facts.
    carried = ends.join(next_hour(ends.select("hour")), "hour").select(
        F.explode(F.sequence(F.col("hour") + 1, F.coalesce("next", F.col("hour") + 1))).alias("hour"), "reading")
    lookup = known.unionByName(carried).groupBy("hour").agg(F.collect_list("reading").alias("readings"))
    last = known.agg(F.max("hour")).first()[0]
    side = bounded_broadcast(lookup.withColumnRenamed("hour", "__hour"), max_rows)
    found = F.aggregate(F.filter("__readings", lambda r: r["at"] <= F.col(fact_time)), F.lit(None).cast(lookup.schema["readings"].dataType.elementType),
                        lambda best, r: F.when(best.isNull() | (r["at"] > best["at"]), r).otherwise(best))
    slot = F.least(_hour(F.col(fact_time)), F.lit(None if last is None else last + 1).cast("long"))
    slot = F.when(F.col(fact_time).isNotNull(), slot)  # least() would skip a null
    return (facts.withColumn("__hour", slot).join(side.withColumnRenamed("readings", "__readings"), "__hour", "left").withColumn("__found", found)
            .select(*facts.columns, *(F.col("__found")["at" if c == reading_time else c].alias(name) for c, name in columns.items())))
