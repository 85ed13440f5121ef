"""Data-quality audits: what trip cleaning rejects, and repeated dimension
keys that would multiply joined trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.timeslots import date_hour_slot, duration_minutes
from tripscope.operators.cleaning import (
    MAX_TRIP_MINUTES, MIN_TRIP_MINUTES, canonical_zone_keys, clean_weather, trip_validity,
)
from tripscope.operators.joins import SERIES_BROADCAST_ROWS, ZONE_BROADCAST_ROWS, bounded_broadcasts
from tripscope.sources.tables import TAXI_TRIPS, TAXI_ZONES, WEATHER_LINES, read_table

AUDIT_RULES = ["null_time", "null_zone", "fare_not_positive", "distance_not_positive",
               "duration_out_of_range", "kept", "no_weather_match", "no_zone_match"]


def cleaning_audit(raw: DataFrame, weather: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows each cleaning rule rejects, counted independently over all raw
    trips, plus the kept rows and those of them that later find no weather
    hour or no zone.

    One pass: raw trips are left-joined to the distinct weather slots and
    zone keys (both broadcast after one size check, and distinct, so no trip
    is duplicated) and every rule is a ``count_if`` of the same aggregate.
    """
    slots = weather.select(F.col("date").alias("pickup_date"), F.col("hour").alias("pickup_hour"),
                           F.lit(True).alias("has_weather")).distinct()
    keys = canonical_zone_keys(zones).select("zone_key").distinct()
    date, hour = date_hour_slot("tpep_pickup_datetime")
    minutes = duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    slots, checked = bounded_broadcasts((slots, SERIES_BROADCAST_ROWS), (keys, ZONE_BROADCAST_ROWS))
    rows = (raw.withColumns({"kept": trip_validity(), "pickup_date": date, "pickup_hour": hour,
                             "minutes": minutes})
            .join(slots, ["pickup_date", "pickup_hour"], "left")
            .join(checked.select(F.col("zone_key").alias("PULocationID"), F.lit(True).alias("pu_ok")),
                  "PULocationID", "left")
            .join(checked.select(F.col("zone_key").alias("DOLocationID"), F.lit(True).alias("do_ok")),
                  "DOLocationID", "left"))
    both_times = F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()
    counts = rows.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(F.col("tpep_pickup_datetime").isNull()
                   | F.col("tpep_dropoff_datetime").isNull()).alias("null_time"),
        F.count_if(F.col("PULocationID").isNull() | F.col("DOLocationID").isNull()).alias("null_zone"),
        F.count_if(F.coalesce(F.col("fare_amount") <= 0, F.lit(True))).alias("fare_not_positive"),
        F.count_if(F.coalesce(F.col("trip_distance") <= 0, F.lit(True))).alias("distance_not_positive"),
        F.count_if(both_times & ((F.col("minutes") <= MIN_TRIP_MINUTES)
                                 | (F.col("minutes") >= MAX_TRIP_MINUTES))).alias("duration_out_of_range"),
        F.count_if("kept").alias("kept"),
        F.count_if(F.col("kept") & F.col("has_weather").isNull()).alias("no_weather_match"),
        F.count_if(F.col("kept") & (F.col("pu_ok").isNull() | F.col("do_ok").isNull()))
        .alias("no_zone_match"))
    long = counts.unpivot("raw", AUDIT_RULES, "rule", "rows")
    order = F.array_position(F.array(*[F.lit(r) for r in AUDIT_RULES]), F.col("rule"))
    return (long.select("rule", F.col("rows").cast("bigint").alias("rows"),
                        F.try_divide(F.col("rows") * 100.0, F.col("raw")).alias("pct"))
            .orderBy(order))


def dimension_key_check(zones: DataFrame, weather: DataFrame) -> DataFrame:
    """Key values that occur more than once: zone ``LocationID`` text, and
    the (date, hour) slot of cleaned weather, with how many distinct full
    rows carry each."""
    zone_cols = zones.columns
    zone_dups = (zones.groupBy(F.col("LocationID").alias("key_value"))
                 .agg(F.count(F.lit(1)).alias("occurrences"),
                      F.count_distinct(F.struct(*zone_cols)).alias("distinct_rows"))
                 .where(F.col("occurrences") > 1)
                 .select(F.lit("taxi_zones").alias("table_name"), "key_value", "occurrences",
                         "distinct_rows"))
    weather_cols = weather.columns
    key = F.concat(F.date_format("date", "yyyy-MM-dd"), F.lit("T"),
                   F.lpad(F.col("hour").cast("string"), 2, "0"))
    # A row whose time could not be read has no key to repeat.
    weather_dups = (weather.where(key.isNotNull()).groupBy(key.alias("key_value"))
                    .agg(F.count(F.lit(1)).alias("occurrences"),
                         F.count_distinct(F.struct(*weather_cols)).alias("distinct_rows"))
                    .where(F.col("occurrences") > 1)
                    .select(F.lit("weather").alias("table_name"), "key_value", "occurrences",
                            "distinct_rows"))
    return zone_dups.unionByName(weather_dups).orderBy("table_name", "key_value")


def run_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_audit(read_table(spark, data_dir, TAXI_TRIPS),
                          clean_weather(read_table(spark, data_dir, WEATHER_LINES)),
                          read_table(spark, data_dir, TAXI_ZONES))


def run_dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_key_check(read_table(spark, data_dir, TAXI_ZONES),
                               clean_weather(read_table(spark, data_dir, WEATHER_LINES)))
