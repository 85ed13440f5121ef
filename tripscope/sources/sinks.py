"""Writers, and a reader of stored file sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sink_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                 replace_partitions_only: bool = False) -> None:
    """Write Parquet, replacing earlier output.

    With ``partition_by`` and ``replace_partitions_only``, only the
    partitions present in ``df`` are replaced and other partitions stay.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if replace_partitions_only:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def sink_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header line; null is an empty field.

    Blanks around values are kept.  ``single_file`` coalesces to one task and
    is meant only for small reports, never for fact tables.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def file_bytes(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    """Total size in bytes of the data files under ``path``.

    Uses the file metadata column, so no data column is read.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    sizes = (reader.load(path)
             .select(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_size").alias("size"))
             .distinct()
             .agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")))
    return int(sizes.first()["bytes"])
