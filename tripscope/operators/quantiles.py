"""Exact quantiles by distributed selection.

A quantile is the value at one rank of the sorted values. A mergeable sketch first gives a narrow
range that must hold it. Rows below the range are only counted, those inside are counted per
distinct value, and the wanted rank is read off these counts. So a
group of any size is never gathered or sorted as a whole: one task sees about a
few thousandths of its distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Accuracy of approximate quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
MARGIN = 2 / QUANTILE_ACCURACY


def exact_quantiles(df: DataFrame, value: Column | str, probs: Sequence[float], keys: Sequence[str] = (), few_groups: bool = False) -> DataFrame:
    """(keys, probability, value): of the n non-null values of a group in ascending order, the one at p * n, rounded up.

    Values are doubles. Null keys form a group of their own; a group without values has no row.
    With ``few_groups`` the ranges are broadcast, so rows stay where they are and no task sorts a large group.
    """
    names = [f"key{i}" for i in range(len(keys))]
    value = F.col(value) if isinstance(value, str) else value
    rows = df.select(*(F.col(k).alias(n) for k, n in zip(keys, names)), value.cast("double").alias("value")).where("value IS NOT NULL")
    bounds = [bound for p in probs for bound in (max(0.0, p - MARGIN), min(1.0, p + MARGIN))]
    sketch = rows.groupBy(*names).agg(F.count(F.lit(1)).cast("decimal(20,0)").alias("n"), F.percentile_approx("value", bounds, QUANTILE_ACCURACY).alias("b"))
    ranges = sketch.where("n > 0").select(*(F.col(n).alias(f"own_{n}") for n in names), F.array(*(
        F.struct(F.lit(float(p)).alias("probability"), F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(Decimal(str(p))))).cast("long").alias("rank"),
                 F.col("b")[2 * i].alias("low"), F.col("b")[2 * i + 1].alias("high")) for i, p in enumerate(probs))).alias("ranges"))
    same = F.lit(True)
    for n in names:
        same = same & F.col(n).eqNullSafe(F.col(f"own_{n}"))
    wanted = [*names, "probability", "rank"]
    inside = F.when(F.col("value") >= F.col("low"), F.col("value"))
    counts = (rows.join(F.broadcast(ranges) if few_groups or not names else ranges, same).select(*names, "value", F.inline("ranges"))
              .where("value <= high").groupBy(*wanted, inside.alias("value")).agg(F.count(F.lit(1)).alias("rows")))
    upto = F.sum("rows").over(Window.partitionBy(*wanted).orderBy(F.asc_nulls_first("value")))
    found = counts.withColumn("upto", upto).where("upto >= rank").groupBy(*wanted).agg(F.min_by(F.struct("value"), "upto").alias("found"))
    exact = F.coalesce("found.value", F.raise_error(F.lit("a quantile lies outside the range of its sketch")).cast("double"))
    return found.select(*(F.col(n).alias(k) for k, n in zip(keys, names)), "probability", exact.alias("value"))


def column_quantiles(df: DataFrame, col: str, probs: Sequence[float], exact: bool = False) -> list:
    """The quantiles of one column in the order of ``probs``, nulls if it has no values; approximate ones unless ``exact``."""
    if exact:
        found = {r["probability"]: r["value"] for r in exact_quantiles(df, col, probs).collect()}
        return [found.get(float(p)) for p in probs]
    return df.agg(F.percentile_approx(col, list(probs), QUANTILE_ACCURACY)).first()[0] or [None] * len(probs)
