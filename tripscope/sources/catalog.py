"""Catalog registration: temporary views, external tables and stored views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(identifier: str) -> str:
    return ".".join(f"`{part}`" for part in identifier.split("."))


def sql_temp_view(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Name DataFrames as session views and run SQL over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)} LOCATION '{location}'")


def external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Register existing files as a catalog table; repeating it is harmless.

    The table's schema comes from the files, and dropping the table leaves
    the files in place.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} USING {fmt} LOCATION '{path}'")
    return spark.table(name)


def catalog_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Store a view over catalog tables, replacing an earlier definition."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")
    return spark.table(name)
