"""File scans: Parquet, CSV in its three schema modes, CSV with a preamble,
plain text, and literal rows."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read Parquet files or folders; the schema comes from the footers."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def scan_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header line; every column is a string."""
    return spark.read.option("header", True).csv(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header, inferring column types (an extra pass)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def scan_csv_declared(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV with a header against a declared schema, in one pass.

    Leading and trailing blanks of fields are kept, so values round-trip
    exactly.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def scan_csv_preamble(spark: SparkSession, path: str, schema: str,
                      row_pattern: str) -> DataFrame:
    """Read CSV files whose data lines sit below metadata and header lines.

    Lines are read as text; only those matching ``row_pattern`` are parsed
    with ``from_csv`` against ``schema``.  This works across many files and
    input splits, because no line depends on its position in the file.
    Quoted fields that span lines are not supported.
    """
    lines = spark.read.text(path)
    return (lines.where(F.col("value").rlike(row_pattern))
            .select(F.from_csv("value", schema).alias("row"))
            .select("row.*"))


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in column ``value``."""
    return spark.read.text(path)


def scan_lines_with_source(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as (``source_file``, ``value``): the form in which
    downloaded weather files feed :func:`tripscope.operators.cleaning.clean_weather`."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("source_file"),
                                        F.col("value"))
