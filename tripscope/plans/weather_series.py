"""The hourly weather series: a complete, gap-filled hour table, and a keyed
weather table merged from monthly downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.labels import weather_severity
from tripscope.functions.timeslots import hour_start
from tripscope.operators.changes import version_changes
from tripscope.operators.cleaning import clean_trips, clean_weather, weather_by_header
from tripscope.operators.as_of import latest_reading
from tripscope.operators.series import (
    forward_fill_bounded, hour_spine, latest_per_key, span_in_hours,
)
from tripscope.session import work_dir
from tripscope.sources.tables import TAXI_TRIPS, WEATHER_LINES, read_table
from tripscope.sources.versions import read_latest, write_next

WEATHER_KEYS = ["date", "hour"]
SOURCE_ORDER = ["source_file", "line_no"]
HOUR_TABLE_COLUMNS = ["date", "hour", "time", "temperature", "precipitation", "wind_speed",
                      "weather_severity", "parsed_time", "source_file"]


def observed_hours(weather: DataFrame) -> DataFrame:
    """One row per whole hour with an observation: the one from the later file, then the later line."""
    hourly = weather.where(F.col("parsed_time").isNotNull()).select(
        hour_start("parsed_time").alias("parsed_time"), "temperature", "precipitation",
        *SOURCE_ORDER)
    return latest_per_key(hourly, ["parsed_time"], SOURCE_ORDER)


def weather_gap_fill(weather: DataFrame, max_gap: int = 2) -> DataFrame:
    """One row per whole hour from the first to the last observation.

    ``weather`` is cleaned weather with its source columns.  An hour with
    several rows takes the one from the later file (then later line).
    ``temperature`` falls back to the latest earlier non-null reading at most
    ``max_gap`` hours old; ``precipitation`` is never filled, so a missing
    hour is Clear/Cloudy.
    """
    spark = weather.sparkSession
    observed = observed_hours(weather)
    first, hours = span_in_hours(observed, "parsed_time")
    spine = hour_spine(spark, first, hours, "parsed_time")
    filled = forward_fill_bounded(observed, "parsed_time", "temperature", max_gap)
    return (spine.join(observed.select("parsed_time", "precipitation",
                                       F.lit(True).alias("observed")), "parsed_time", "left")
            .join(filled, "parsed_time", "left")
            .select("parsed_time",
                    F.coalesce(F.col("observed"), F.lit(False)).alias("observed"),
                    "temperature", "precipitation",
                    weather_severity("precipitation").alias("weather_severity"))
            .orderBy("parsed_time"))


def merge_weather_hours(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge parsed weather rows into a table keyed by (date, hour): the row
    from the greatest source file, then line, wins.  Merging the same rows
    again, or in another order, gives the same table."""
    rows = incoming.select(*HOUR_TABLE_COLUMNS, "line_no")
    if existing is not None:
        rows = existing.select(*HOUR_TABLE_COLUMNS, "line_no").unionByName(rows)
    return latest_per_key(rows, WEATHER_KEYS, SOURCE_ORDER).select(*HOUR_TABLE_COLUMNS, "line_no")


def upsert_weather_hours(spark: SparkSession, lines: DataFrame, table_path: str) -> DataFrame:
    """Merge the weather downloads in ``lines`` into the keyed table at ``table_path``.

    The merge is idempotent and order-free (per hour, the row from the
    greatest file, then line, wins), so all files of a run are merged at once.
    The result becomes a new version of the table; the earlier one stays as it is, so a
    write that fails part-way loses no hour and can simply be repeated.
    """
    parsed = clean_weather(lines, keep_source=True)
    write_next(merge_weather_hours(read_latest(spark, table_path), parsed), table_path)
    return read_weather_hours(spark, table_path)


def read_weather_hours(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest complete version of the keyed table."""
    return read_latest(spark, table_path).select(*HOUR_TABLE_COLUMNS)


def run_weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_gap_fill(clean_weather(read_table(spark, data_dir, WEATHER_LINES),
                                          keep_source=True))


def trips_with_latest_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Every cleaned trip with the latest weather reading at or before its pick-up, however old, and the reading's age in minutes.

    ``weather`` is cleaned weather with its source columns; of readings at one time the later file, then line, wins.
    """
    columns = {"parsed_time": "weather_time", "temperature": "temperature", "precipitation": "precipitation", "weather_severity": "weather_severity"}
    found = latest_reading(trips, "tpep_pickup_datetime", weather, "parsed_time", SOURCE_ORDER, columns)
    return found.withColumn("reading_age_min", F.timestamp_diff("MICROSECOND", F.col("weather_time"), F.col("tpep_pickup_datetime")) / 6e7)


def run_trips_with_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_with_latest_weather(clean_trips(read_table(spark, data_dir, TAXI_TRIPS)),
                                     clean_weather(read_table(spark, data_dir, WEATHER_LINES), keep_source=True))


def weather_version_changes(weather: DataFrame) -> DataFrame:
    """What changes when a rolling weather table drops its first file and takes up its last one.

    ``weather`` is cleaned weather with its source columns.
    """
    first, last = weather.agg(F.min("source_file"), F.max("source_file")).first()
    columns = ["time", "temperature", "precipitation", "wind_speed"]
    old, new = (weather.where(F.col("source_file") != F.lit(gone)).select(*columns) for gone in (last, first))
    return version_changes(old, new, ["time"])


def run_weather_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_version_changes(clean_weather(read_table(spark, data_dir, WEATHER_LINES), keep_source=True))


def run_weather_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_by_header(read_table(spark, data_dir, WEATHER_LINES))


def run_upsert_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    table = f"{work_dir(spark, 'weather-hours')}/weather_hours"
    return upsert_weather_hours(spark, read_table(spark, data_dir, WEATHER_LINES), table)
