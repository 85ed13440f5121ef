"""Grouped aggregates: counts, means, mode, quantiles, pivots and shares.

All of these aggregate partially on each task before the shuffle, so a hot
key (one zone, one payment code) is reduced to one partial row per task and
never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.numeric import round_half_away
from tripscope.operators.quantiles import QUANTILE_ACCURACY, exact_quantiles


def count_rows(df: DataFrame, where: Column | None = None) -> DataFrame:
    """One row, ``count``: all rows, or the rows passing ``where``."""
    if where is None:
        return df.agg(F.count(F.lit(1)).alias("count"))
    return df.agg(F.count_if(where).alias("count"))


def group_aggregate(df: DataFrame, keys: Sequence[str | Column],
                    measures: dict[str, Column], places: dict[str, int] | None = None) -> DataFrame:
    """Aggregate ``measures`` by ``keys``; null keys form their own group.

    ``places`` rounds named measures half away from zero after aggregation.
    """
    places = places or {}
    out = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])
    if places:
        out = out.withColumns({name: round_half_away(name, p) for name, p in places.items()})
    return out


def group_mode(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Most frequent value of ``col`` per group; ties go to the lowest value."""
    return df.groupBy(*keys).agg(F.mode(col, deterministic=True).alias(alias or f"mode_{col}"))


def group_median(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None,
                 exact: bool = False) -> DataFrame:
    """Median of ``col`` per group, an observed value.

    Approximate by default (rank error 1/10,000 of the group size); exact
    takes the lower middle value, as a double, and gathers no group in one task.
    """
    alias = alias or f"median_{col}"
    if not exact:
        return df.groupBy(*keys).agg(F.percentile_approx(col, 0.5, QUANTILE_ACCURACY).alias(alias))
    groups = df.select(*keys).distinct()
    medians = exact_quantiles(df, col, [0.5], keys).select(*(F.col(k).alias(f"own_{k}") for k in keys), F.col("value").alias(alias))
    same = F.lit(True)
    for k in keys:
        same = same & groups[k].eqNullSafe(medians[f"own_{k}"])
    return groups.join(medians, same, "left").select(*keys, alias)


def group_max_by(df: DataFrame, keys: Sequence[str], col: str, order: str,
                 alias: str | None = None) -> DataFrame:
    """Value of ``col`` at the largest ``order`` per group."""
    return df.groupBy(*keys).agg(F.max_by(col, order).alias(alias or f"{col}_at_max_{order}"))


def quantile_profile(df: DataFrame, col: str | Column, probs: Sequence[float],
                     keys: Sequence[str] = (), prefix: str | None = None,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of ``col``, one row per probability.

    Each result is an observed value whose rank is within n / ``accuracy``
    of p * n.  With ``prefix`` the quantiles are returned as columns
    ``<prefix>_p10`` etc. on one row per group instead.
    """
    value = F.col(col) if isinstance(col, str) else col
    sketch = F.percentile_approx(value, list(probs), accuracy)
    if prefix:
        cols = [F.element_at("q", i + 1).alias(f"{prefix}_p{int(round(p * 100)):02d}")
                for i, p in enumerate(probs)]
        return df.groupBy(*keys).agg(sketch.alias("q")).select(*keys, *cols)
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    pairs = F.transform(
        probs_col,
        lambda p, i: F.struct(p.alias("probability"), F.element_at(F.col("q"), i + 1).alias("value")))
    return (df.groupBy(*keys).agg(sketch.alias("q"))
            .select(*keys, F.inline(pairs)))


def pivot_counts(df: DataFrame, row: str | Column, col: str, values: Sequence,
                 names: Sequence[str] | None = None) -> DataFrame:
    """Row counts per ``row`` and each listed ``col`` value, side by side.

    The values are given, so no extra job discovers them.  A cell without
    rows is null, not zero.
    """
    out = df.groupBy(row).pivot(col, list(values)).count()
    if names:
        out = out.withColumnsRenamed({str(v): n for v, n in zip(values, names)})
    return out


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def predicate_share(df: DataFrame, condition: Column, count_name: str = "n_matching",
                    total_name: str = "n_total", pct_name: str = "pct") -> DataFrame:
    """Count and percentage of rows meeting ``condition``, in one pass."""
    return (df.agg(F.count_if(condition).alias(count_name), F.count(F.lit(1)).alias(total_name))
            .withColumn(pct_name, F.try_divide(F.col(count_name) * F.lit(100.0), F.col(total_name))))
