"""Sessions of continuous activity, cut where nothing happened for a while.

Events are first joined into pieces within each user's day, so a very active user is spread over many tasks. Only the first
and the last piece of a day can go on in another day; these few are then joined per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_MINUTES = 30


def _starts_session(starts: str, ends: str, over: list[str], gap_minutes: float) -> Column:
    """1 for a piece that starts a session, 0 for one that follows the piece before it closely enough."""
    order = Window.partitionBy(*over).orderBy(starts, ends)
    pause = F.timestamp_diff("MICROSECOND", F.lag(ends).over(order), F.col(starts))
    return F.coalesce((pause > int(gap_minutes * 60_000_000)).cast("long"), F.lit(1).cast("long"))


def sessions(events: DataFrame, user: str, time: str, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """(user, session_start, session_end, events): one row per session, with its first and last time and its number of rows.

    An event continues a session if it follows the one before by at most the gap. Rows without user or time belong to no session.
    """
    names = ["session_start", "session_end"]
    moments = (events.where(F.col(user).isNotNull() & F.col(time).isNotNull()).groupBy(F.col(user).alias("user"), F.col(time).alias("session_start"))
               .agg(F.count(F.lit(1)).alias("events")).select("user", F.to_date("session_start").alias("day"), "session_start", F.col("session_start").alias("session_end"), "events"))

    def joined(pieces: DataFrame, over: list[str]) -> DataFrame:
        new = pieces.withColumn("new", _starts_session(*names, over, gap_minutes))
        numbered = new.withColumn("session", F.sum("new").over(Window.partitionBy(*over).orderBy(*names)))
        return numbered.groupBy(*over, "session").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events"))

    daily = joined(moments, ["user", "day"])
    edge = (F.col("session") == 1) | (F.col("session") == F.max("session").over(Window.partitionBy("user", "day")))
    daily = daily.withColumn("edge", edge)
    out = ["user", *names, "events"]
    across = joined(daily.where("edge").select(*out), ["user"])
    return daily.where("NOT edge").select(*out).unionByName(across.select(*out)).withColumnRenamed("user", user)
