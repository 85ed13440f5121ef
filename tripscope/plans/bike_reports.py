"""Bike-share ride reports and the CSV-to-Parquet conversion of a ride export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators.ranking import top_rows
from tripscope.plans.trip_reports import trips_by_hour
from tripscope.schemas import BIKE_RIDE_SCHEMA
from tripscope.sources.files import scan_csv_declared, scan_csv_inferred, scan_parquet
from tripscope.sources.sinks import file_bytes, sink_parquet
from tripscope.sources.tables import BIKE_RIDES, read_table


def rides_by_type_member(rides: DataFrame) -> DataFrame:
    """Rides per (rideable_type, member_casual), exact text, nulls grouped."""
    return (rides.groupBy("rideable_type", "member_casual")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("rideable_type").asc_nulls_first(),
                     F.col("member_casual").asc_nulls_first()))


def rides_by_hour(rides: DataFrame) -> DataFrame:
    """Rides per clock hour of their start."""
    return trips_by_hour(rides, ts="started_at")


def top_stations(rides: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` start stations with most rides; names compared exactly."""
    counts = (rides.where(F.col("start_station_name").isNotNull())
              .groupBy("start_station_name").agg(F.count(F.lit(1)).alias("count")))
    return top_rows(counts, [F.col("count").desc(), F.col("start_station_name")], n)


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str,
                   schema=BIKE_RIDE_SCHEMA) -> DataFrame:
    """Convert a CSV export to Parquet with a declared schema, and confirm it.

    Reads the CSV once with inferred types and once with the declared
    schema, writes the declared read as Parquet (replacing earlier output),
    reads the copy back, and returns one row with the three row counts and
    the CSV and Parquet sizes in bytes.  The three counts are taken in one job.
    """
    inferred = scan_csv_inferred(spark, csv_path)
    declared = scan_csv_declared(spark, csv_path, schema)
    sink_parquet(declared, parquet_path)
    copy = scan_parquet(spark, parquet_path)
    reads = (inferred.select(F.lit("rows_inferred").alias("read"))
             .unionByName(declared.select(F.lit("rows_declared").alias("read")))
             .unionByName(copy.select(F.lit("rows_parquet").alias("read"))))
    names = ["rows_inferred", "rows_declared", "rows_parquet"]
    counts = (reads.groupBy().pivot("read", names).count()
              .select(*[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]))
    return counts.withColumns({
        "csv_bytes": F.lit(file_bytes(spark, csv_path, "csv")).cast("bigint"),
        "parquet_bytes": F.lit(file_bytes(spark, parquet_path)).cast("bigint"),
    })


def run_rides_by_type_member(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides_by_type_member(read_table(spark, data_dir, BIKE_RIDES))


def run_rides_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides_by_hour(read_table(spark, data_dir, BIKE_RIDES))


def run_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_stations(read_table(spark, data_dir, BIKE_RIDES))
