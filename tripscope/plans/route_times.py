"""Bikes against taxis on the same routes between taxi zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators.cleaning import MAX_TRIP_MINUTES, MIN_TRIP_MINUTES, clean_trips
from tripscope.operators.spatial import assign_zones
from tripscope.sources.tables import BIKE_RIDES, TAXI_TRIPS, ZONE_SHAPES, read_table

ROUTE = ["from_zone", "to_zone"]


def bike_vs_taxi_routes(rides: DataFrame, trips: DataFrame, shapes: DataFrame) -> DataFrame:
    """Numbers and mean minutes of bike rides and cleaned taxi trips on every route that both use, and the ratio of the two means.

    Rides are placed by their coordinates. Copies of a ride count once, and rides have to last as long as taxi trips do. Both
    sides are added up per route before they meet, so only routes are joined.
    """
    zones = shapes.select(F.col("LocationID").alias("zone_id"), F.col("geometry").alias("wkt"))
    minutes = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / 6e7
    timed = (rides.select("ride_id", "start_lng", "start_lat", "end_lng", "end_lat", minutes.alias("minutes"))
             .where((F.col("minutes") > MIN_TRIP_MINUTES) & (F.col("minutes") < MAX_TRIP_MINUTES)).dropDuplicates(["ride_id"]))
    placed = assign_zones(timed, zones, "start_lng", "start_lat", out_col="from_zone").where("from_zone IS NOT NULL")
    placed = assign_zones(placed, zones, "end_lng", "end_lat", out_col="to_zone").where("to_zone IS NOT NULL")
    bikes = placed.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("bike_rides"), F.avg("minutes").alias("avg_bike_min"))
    taxis = trips.groupBy(F.col("PULocationID").alias("from_zone"), F.col("DOLocationID").alias("to_zone")).agg(
        F.count(F.lit(1)).alias("taxi_trips"), F.avg("duration_min").alias("avg_taxi_min"))
    return bikes.join(taxis, ROUTE).select(*ROUTE, "bike_rides", "taxi_trips", "avg_bike_min", "avg_taxi_min",
                                           (F.col("avg_bike_min") / F.col("avg_taxi_min")).alias("bike_time_ratio"))


def run_bike_vs_taxi_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return bike_vs_taxi_routes(read_table(spark, data_dir, BIKE_RIDES), clean_trips(read_table(spark, data_dir, TAXI_TRIPS)), read_table(spark, data_dir, ZONE_SHAPES))
