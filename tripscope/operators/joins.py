"""Joins of the trip fact table to its small dimensions.

Dimensions are broadcast only after their size is checked (or when their
size is bounded by construction), so the trip table is never shuffled for a
join.  A dimension over its cap falls back to an ordinary join that Spark
plans as a shuffle join, with adaptive skew handling for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps under which a dimension is broadcast: rows, and bytes as measured by
# the length of each row written as JSON (an over-estimate of the binary
# size that is sent to every executor).
ZONE_BROADCAST_ROWS = 1_000_000
SERIES_BROADCAST_ROWS = 5_000_000
BROADCAST_BYTES = 64 * 1024 * 1024


def within_bounds(*sides: tuple[DataFrame, int], max_bytes: int = BROADCAST_BYTES) -> list[bool]:
    """Whether each side holds at most its row cap and ``max_bytes``; all sides are measured in one job.

    Rows and bytes are added up by the tasks that read a side, and only the sums move.
    """
    sums = None
    for i, (df, _) in enumerate(sides):
        row_bytes = F.length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
        total = df.agg(F.lit(i).alias("side"), F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b"))
        sums = total if sums is None else sums.unionAll(total)
    sizes = {r["side"]: (r["n"], r["b"] or 0) for r in sums.collect()}
    return [sizes[i][0] <= cap and sizes[i][1] <= max_bytes for i, (_, cap) in enumerate(sides)]


def bounded_broadcasts(*sides: tuple[DataFrame, int],
                       max_bytes: int = BROADCAST_BYTES) -> list[DataFrame]:
    """Each side with a broadcast hint if it is :func:`within_bounds`; a larger one gets
    no hint, and Spark plans a shuffle join for it."""
    return [F.broadcast(df) if small else df
            for (df, _), small in zip(sides, within_bounds(*sides, max_bytes=max_bytes), strict=True)]


def bounded_broadcast(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint if it holds at most ``max_rows`` rows and
    ``max_bytes`` bytes (see :func:`bounded_broadcasts`)."""
    return bounded_broadcasts((df, max_rows), max_bytes=max_bytes)[0]


def join_time_bucket(fact: DataFrame, series: DataFrame,
                     fact_keys: Sequence[str] = ("pickup_date", "pickup_hour"),
                     series_keys: Sequence[str] = ("date", "hour"),
                     columns: Sequence[str] = (), how: str = "inner",
                     max_rows: int | None = SERIES_BROADCAST_ROWS) -> DataFrame:
    """Attach an hourly series to facts by equality on a (date, hour) slot.

    Facts without a matching slot are dropped by an inner join; a slot
    present twice in the series yields the fact twice.  With ``max_rows``
    None the series is taken as already size-checked (hinted or not).
    """
    renamed = series.select(
        *[F.col(s).alias(f) for s, f in zip(series_keys, fact_keys)],
        *[F.col(c) for c in columns])
    side = renamed if max_rows is None else bounded_broadcast(renamed, max_rows)
    return fact.join(side, list(fact_keys), how)


def join_role_dimension(fact: DataFrame, dim: DataFrame, dim_key: str,
                        roles: dict[str, dict[str, str]], how: str = "inner",
                        max_rows: int | None = ZONE_BROADCAST_ROWS) -> DataFrame:
    """Join one dimension several times, once per role.

    ``roles`` maps a fact key column to {dimension column: output name}; for
    trips, the zone table plays pick-up and drop-off.  The size check runs
    once for all roles (not at all with ``max_rows`` None, for a side
    already checked).
    """
    side = dim if max_rows is None else bounded_broadcast(dim, max_rows)
    out = fact
    for fact_key, columns in roles.items():
        projected = side.select(F.col(dim_key).alias(fact_key),
                                *[F.col(c).alias(a) for c, a in columns.items()])
        out = out.join(projected, fact_key, how)
    return out


def join_lookup_left(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                     max_rows: int = ZONE_BROADCAST_ROWS) -> DataFrame:
    """Left join to a lookup: every fact row is kept, unmatched rows get nulls."""
    side = bounded_broadcast(dim, max_rows)
    return fact.join(side, fact[fact_key] == side[dim_key], "left")


def join_area_profile(fact: DataFrame, profile: DataFrame, fact_key: str, profile_key: str,
                      columns: dict[str, str]) -> DataFrame:
    """Left join a per-area profile: every fact row is kept, and rows whose
    area has no profile get nulls.

    Only for profiles with a bound by construction (one row per area label,
    such as a borough roll-up), which are broadcast without a check.
    """
    side = profile.select(F.col(profile_key).alias(fact_key),
                          *[F.col(c).alias(a) for c, a in columns.items()])
    return fact.join(F.broadcast(side), fact_key, "left")
