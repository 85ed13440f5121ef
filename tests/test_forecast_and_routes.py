"""The demand forecast against its plain rival and against leaks, and bike routes against small worked cases."""

import os

import pytest
from pyspark.sql import functions as F

from tripscope.operators.cleaning import clean_trips, clean_weather
from tripscope.plans import demand_forecast, route_times
from tripscope.plans.weather_series import weather_gap_fill
from tripscope.session import work_dir


def _inputs(spark, folder):
    read = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    return clean_trips(read("taxi_trips")), weather_gap_fill(clean_weather(read("weather_lines"), keep_source=True)), read("taxi_zones")


@pytest.mark.parametrize("scale", ["sf0.1", "sf0.001"])
def test_forecast_holds_up_against_the_plain_mean(spark, data_root, scale):
    trips, hours, zones = _inputs(spark, os.path.join(data_root, scale))
    folder = work_dir(spark, "forecast-test")
    rows = demand_forecast.forecast_zone_demand(trips, hours, zones, folder)
    assert rows.count() == 265 * 14 * 24 and rows.where("forecast IS NULL OR forecast < 0 OR trips IS NULL").isEmpty()
    error = spark.read.parquet(f"{folder}/errors").first()
    assert error["forecast"] <= 1.02 * error["usual"]
    last = hours.agg(F.max("parsed_time")).first()[0]
    inside = trips.where((F.col("tpep_pickup_datetime") > F.lit(last) - F.expr("INTERVAL 14 DAYS")) & (F.date_trunc("HOUR", "tpep_pickup_datetime") <= F.lit(last)))
    inside = inside.where(F.date_trunc("HOUR", "tpep_pickup_datetime") > F.lit(last) - F.expr("INTERVAL 14 DAYS")).join(zones.select(F.col("LocationID").cast("bigint").alias("PULocationID")), "PULocationID")
    assert rows.agg(F.sum("trips")).first()[0] == inside.count()


def test_forecast_ignores_trips_of_the_test_hours(spark, tiny_dir):
    trips, hours, zones = _inputs(spark, tiny_dir)
    last = hours.agg(F.max("parsed_time")).first()[0]
    before = trips.where(F.date_trunc("HOUR", "tpep_pickup_datetime") <= F.lit(last) - F.expr("INTERVAL 14 DAYS"))
    full, cut = (demand_forecast.forecast_zone_demand(t, hours, zones, work_dir(spark, "forecast-leak")).drop("trips") for t in (trips, before))
    assert full.exceptAll(cut).isEmpty() and cut.count() == full.count()


def test_routes_need_both_bikes_and_taxis(spark):
    square = lambda x: f"POLYGON(({x} 0, {x + 1} 0, {x + 1} 1, {x} 1, {x} 0))"
    shapes = spark.createDataFrame([(1, square(0)), (2, square(1))], "LocationID long, geometry string")
    start = "2031-01-01 08:00:00"
    rides = [("a", 0.5, 1.5, 10.5), ("a", 0.5, 1.5, 10.5), ("b", 0.2, 1.2, 20.0), ("c", 0.5, 0.6, 5.0), ("d", 0.5, 9.0, 5.0), ("e", None, 1.5, 5.0), ("f", 0.5, 1.5, 1.0)]
    at = F.lit(start).cast("timestamp_ntz")
    rides = spark.createDataFrame([(*r, 0.5) for r in rides], "ride_id string, start_lng double, end_lng double, m double, start_lat double").select(
        "*", F.col("start_lat").alias("end_lat"), at.alias("started_at"), F.timestamp_add("SECOND", (F.col("m") * 60).cast("int"), at).alias("ended_at"))
    trips = spark.createDataFrame([(1, 2, 5.0), (1, 2, 5.0), (2, 1, 9.0)], "PULocationID long, DOLocationID long, duration_min double")
    assert [tuple(r) for r in route_times.bike_vs_taxi_routes(rides, trips, shapes).collect()] == [(1, 2, 2, 2, 15.25, 5.0, 3.05)]
