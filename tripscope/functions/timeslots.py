"""Durations, clock hours and the (date, hour) slot used to match hourly data.

Timestamps are ``timestamp_ntz`` (wall-clock, no zone).  Hours and minutes
are read from the wall clock, so results do not depend on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_MODES = ("nearest_same_day", "nearest", "floor")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minutes from start to end: whole epoch seconds apart, over 60.

    Fractional, and negative when the end precedes the start.
    """
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / 60


def hour_of_day(ts: Column | str) -> Column:
    """Clock hour, 0 to 23; null for a null timestamp."""
    return F.hour(_col(ts))


def date_hour_slot(ts: Column | str, mode: str = "nearest_same_day") -> tuple[Column, Column]:
    """The (date, hour) slot of a timestamp, as two columns.

    ``nearest_same_day`` rounds to the nearest hour (minute 30 and later
    round up) but keeps the calendar date, so 23:30 gives hour 24 of the same
    day; such a slot matches no on-the-hour row of an hourly series.
    ``nearest`` carries 23:30 into hour 0 of the next day.  ``floor`` is the
    clock hour.
    """
    ts = _col(ts)
    if mode == "nearest_same_day":
        return F.to_date(ts), (F.hour(ts) + (F.minute(ts) >= 30).cast("int")).cast("int")
    if mode == "nearest":
        rounded = F.timestamp_add("MINUTE", F.lit(30), ts)
        return F.to_date(rounded), F.hour(rounded).cast("int")
    if mode == "floor":
        return F.to_date(ts), F.hour(ts).cast("int")
    raise ValueError(f"mode must be one of {SLOT_MODES}")


def parse_timestamp_ntz(text: Column | str) -> Column:
    """Parse ISO text such as ``2031-01-14T07:00`` as a wall-clock timestamp.

    Text that is not a valid timestamp gives null instead of failing.
    """
    return _col(text).try_cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """The wall-clock hour containing ``ts``, as ``timestamp_ntz``."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))
