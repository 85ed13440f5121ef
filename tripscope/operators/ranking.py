"""Sorting and top-k.

Top-k keeps ``limit`` right after the sort, so Spark plans a per-task top-k
followed by a merge of k rows per task instead of a full sort of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Global sort; use ``F.desc``/``Column.asc_nulls_last`` for direction."""
    return df.orderBy(*keys)


def top_rows(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1 to n in ``rank_col``.

    ``order`` should end with enough keys to break every tie, so the result
    is determined.  The numbering runs over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *df.columns)


def order_by_position(col: str, ordered_values: Sequence[str]) -> Column:
    """Sort key placing ``ordered_values`` first, in their given order, and
    any other value after them."""
    position = F.array_position(F.array(*[F.lit(v) for v in ordered_values]), F.col(col))
    return F.when(position > 0, position).otherwise(F.lit(len(ordered_values) + 1))
