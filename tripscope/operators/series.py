"""Hourly series: keyed merges where the latest source wins, an hour spine,
and bounded forward filling.

Nothing here uses a window over the whole series: a spine is a distributed
``range``, the latest row per key is a grouped ``max_by``, and a forward
fill within ``max_gap`` steps copies each observation to at most
``max_gap + 1`` later hours and keeps the nearest, so work and memory stay
bounded per hour however long the series is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    Exact repeats collapse; the result does not depend on input order.
    """
    values = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order]))
        .alias("row"))
    return picked.select(*keys, *[F.col(f"row.{c}").alias(c) for c in values])


def hour_spine(spark: SparkSession, first: str | None, hours: int | None,
               col: str = "hour") -> DataFrame:
    """Every whole hour from ``first`` (wall-clock text such as
    ``2031-01-01 00:00:00``) through ``hours`` hours later, generated in
    parallel.  Text, not a Python datetime, keeps the literal free of any
    session time zone."""
    if first is None or hours is None:
        return spark.range(0).select(F.lit(None).cast("timestamp_ntz").alias(col))
    start = F.lit(first).cast("timestamp_ntz")
    return spark.range(int(hours) + 1).select(
        F.timestamp_add("HOUR", F.col("id"), start).alias(col))


def span_in_hours(df: DataFrame, col: str) -> tuple[str | None, int | None]:
    """First value of a wall-clock hour column as text, and the whole hours
    from it to the last value, computed in one aggregate."""
    row = (df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
           .select(F.date_format("lo", "yyyy-MM-dd HH:mm:ss").alias("first"),
                   F.timestamp_diff("HOUR", F.col("lo"), F.col("hi")).alias("hours"))
           .first())
    return row["first"], row["hours"]


def forward_fill_bounded(observed: DataFrame, time_col: str, value_col: str,
                         max_gap: int) -> DataFrame:
    """For each hour that has an observation of ``value_col`` at most
    ``max_gap`` hours earlier (or at the hour), the latest such value.

    Each non-null observation is copied to the ``max_gap + 1`` hours it can
    fill and the nearest copy wins, so the cost is bounded by ``max_gap``.
    """
    offsets = F.sequence(F.lit(0), F.lit(int(max_gap)))
    spread = (observed.where(F.col(value_col).isNotNull())
              .select(F.explode(offsets).alias("lag"), time_col, value_col)
              .select(F.timestamp_add("HOUR", F.col("lag"), F.col(time_col)).alias(time_col),
                      "lag", value_col))
    return spread.groupBy(time_col).agg(F.min_by(value_col, "lag").alias(value_col))
