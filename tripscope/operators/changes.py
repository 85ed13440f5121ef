"""What changed between two versions of a table whose rows may repeat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every distinct row whose number of copies differs, with ``change``, ``old_rows`` and ``new_rows``.

    ``change`` is ``inserted`` if the key occurs only in the new version, ``deleted`` if only in the old one,
    else ``updated``. Nulls equal nulls. Copies are counted before anything is shuffled.
    """
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    both = old.withColumns({"old_rows": one, "new_rows": none}).unionByName(new.withColumns({"old_rows": none, "new_rows": one}))
    rows = both.groupBy(*old.columns).agg(F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows"))
    key = Window.partitionBy(*keys)
    change = F.when(F.sum("old_rows").over(key) == 0, "inserted").when(F.sum("new_rows").over(key) == 0, "deleted").otherwise("updated")
    return rows.withColumn("change", change).where("old_rows <> new_rows").select(*old.columns, "change", "old_rows", "new_rows")


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The new version: each row listed in ``changes`` gets its new number of copies, all others stay."""
    columns = old.columns
    counted = old.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).withColumn("rank", F.lit(0))
    listed = changes.select(*columns, F.col("new_rows").alias("n"), F.lit(1).alias("rank"))
    copies = counted.unionByName(listed).groupBy(*columns).agg(F.max_by("n", "rank").alias("n")).where("n > 0")
    return copies.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("__copy")).drop("__copy")
