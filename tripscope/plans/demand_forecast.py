"""Forecasting the hourly trip demand of each taxi zone from the time and the weather.

A zone's usual number of trips at a clock hour is multiplied by how busy that day of the week is in the whole city, and
by how busy hours of that weather are. Few trips move these factors little. They are taken from counts per hour,
so the trips are read and added up once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.parsing import parse_whole_number
from tripscope.functions.timeslots import hour_start
from tripscope.operators.cleaning import clean_trips, clean_weather
from tripscope.plans.weather_series import weather_gap_fill
from tripscope.session import work_dir
from tripscope.sources.sinks import sink_parquet
from tripscope.sources.tables import TAXI_TRIPS, TAXI_ZONES, WEATHER_LINES, read_table

TEST_DAYS = 14
# Trips as expected that are added to what was seen, so that a factor seen in few trips stays near 1.
STEADYING_TRIPS = 200

log = logging.getLogger("tripscope.demand_forecast")


def busy_factor(hours: DataFrame, kind: str) -> DataFrame:
    """(kind, factor): seen over expected trips in the hours of each kind."""
    seen, expected = F.sum("trips") + F.lit(STEADYING_TRIPS), F.sum("expected") + F.lit(STEADYING_TRIPS)
    return hours.groupBy(kind).agg((seen / expected).alias(f"{kind}_factor"))


def forecast_zone_demand(trips: DataFrame, hours: DataFrame, zones: DataFrame, out_dir: str, test_days: int = TEST_DAYS) -> DataFrame:
    """Forecast the last ``test_days`` of ``hours`` (a gap-filled weather series) for every zone, having learned from the hours before.

    Writes the hourly counts to ``counts``, the forecast to ``forecast`` and its mean squared error, beside that of
    the zone's plain mean at the clock hour, to ``errors`` under ``out_dir``. Returns (LocationID, hour_start, trips, forecast).
    """
    spark = trips.sparkSession
    hours = hours.select(F.col("parsed_time").alias("hour_start"), F.hour("parsed_time").alias("clock"), F.dayofweek("parsed_time").alias("weekday"),
                         F.col("weather_severity").alias("weather"))
    last = hours.agg(F.date_format(F.max("hour_start"), "yyyy-MM-dd HH:mm:ss")).first()[0]
    cut = F.timestamp_add("DAY", F.lit(-test_days), F.lit(last).cast("timestamp_ntz"))
    hours = hours.withColumn("test", F.col("hour_start") > cut)
    counts = trips.groupBy(F.col("PULocationID").alias("zone"), hour_start("tpep_pickup_datetime").alias("hour_start")).agg(F.count(F.lit(1)).alias("trips"))
    sink_parquet(counts.join(hours, "hour_start"), f"{out_dir}/counts")
    counts = spark.read.parquet(f"{out_dir}/counts")

    past = hours.where("NOT test")
    per_clock = past.groupBy("clock").agg(F.count(F.lit(1)).alias("n_hours"))
    usual = counts.where("NOT test").groupBy("zone", "clock").agg(F.sum("trips").alias("total")).join(per_clock, "clock").select("zone", "clock", (F.col("total") / F.col("n_hours")).alias("usual"))
    city = past.join(counts.where("NOT test").groupBy("hour_start").agg(F.sum("trips").alias("trips")), "hour_start", "left").fillna(0, ["trips"])
    city = city.join(usual.groupBy("clock").agg(F.sum("usual").alias("expected")), "clock", "left").fillna(0.0, ["expected"])
    weekdays = busy_factor(city, "weekday")
    city = city.join(weekdays, "weekday").withColumn("expected", F.col("expected") * F.col("weekday_factor"))
    ahead = hours.where("test").join(weekdays, "weekday", "left").join(busy_factor(city, "weather"), "weather", "left")
    factor = F.coalesce("weekday_factor", F.lit(1.0)) * F.coalesce("weather_factor", F.lit(1.0))

    # The series has every hour, so each zone lists its own test hours.
    first, final = ahead.agg(F.min("hour_start"), F.max("hour_start")).select(*(F.date_format(c, "yyyy-MM-dd HH:mm:ss") for c in ("min(hour_start)", "max(hour_start)"))).first()
    each = F.explode(F.sequence(*(F.lit(t).cast("timestamp_ntz") for t in (first, final)), F.expr("INTERVAL 1 HOUR")))
    grid = zones.select(parse_whole_number("LocationID").alias("zone"), each.alias("hour_start"))
    rows = (grid.join(ahead.select("hour_start", "clock", factor.alias("factor")), "hour_start").join(usual, ["zone", "clock"], "left")
            .join(counts.where("test").select("zone", "hour_start", "trips"), ["zone", "hour_start"], "left").fillna(0, ["trips"]).fillna(0.0, ["usual"])
            .select(F.col("zone").alias("LocationID"), "hour_start", "trips", (F.col("usual") * F.col("factor")).alias("forecast"), "usual"))
    sink_parquet(rows, f"{out_dir}/forecast")
    rows = spark.read.parquet(f"{out_dir}/forecast")
    sink_parquet(rows.agg(*(F.avg(F.pow(F.col(c) - F.col("trips"), 2)).alias(c) for c in ("forecast", "usual"))), f"{out_dir}/errors")
    log.info("mean squared error: %s", spark.read.parquet(f"{out_dir}/errors").first())
    return rows.drop("usual")


def run_forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = weather_gap_fill(clean_weather(read_table(spark, data_dir, WEATHER_LINES), keep_source=True))
    return forecast_zone_demand(clean_trips(read_table(spark, data_dir, TAXI_TRIPS)), hours, read_table(spark, data_dir, TAXI_ZONES), work_dir(spark, "demand-forecast"))
