"""Fleet planning: taxis under way at the same time, and bikes that stations need in the morning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators.cleaning import clean_trips
from tripscope.operators.running import daily_peak
from tripscope.sources.tables import BIKE_RIDES, TAXI_TRIPS, read_table


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """The largest number of cleaned trips under way at once, per pick-up zone and day, and when it is first reached.

    A trip is under way from its pick-up until just before its drop-off, on every date that this touches.
    """
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    last = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), end))
    days = trips.select("PULocationID", start.alias("start"), end.alias("end"), F.explode(F.sequence(F.to_date(start), last)).alias("date"))
    midnight, next_midnight = F.col("date").cast("timestamp_ntz"), F.date_add("date", 1).cast("timestamp_ntz")
    ends = F.when(F.col("end") < next_midnight, F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    begins = F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change"))
    changes = days.select("PULocationID", F.explode(F.array(begins, ends)).alias("c")).where("c IS NOT NULL").select("PULocationID", "c.*")
    return daily_peak(changes, ["PULocationID"], "at", "change").select("PULocationID", "date", F.col("peak").alias("peak_trips"), "peak_start")


def station_rebalancing(rides: DataFrame) -> DataFrame:
    """Departures, arrivals and the bikes each station needs at the start of each day so that it never runs out.

    Copies of a ride count once. A half of a ride without station or time is left out.
    """
    halves = F.array(F.struct(F.col("start_station_name").alias("station"), F.col("started_at").alias("at"), F.lit(1).alias("change")),
                     F.struct(F.col("end_station_name").alias("station"), F.col("ended_at").alias("at"), F.lit(-1).alias("change")))
    columns = ["ride_id", "start_station_name", "started_at", "end_station_name", "ended_at"]
    moves = rides.select(*columns).dropDuplicates(["ride_id"]).select(F.inline(halves)).where("station IS NOT NULL AND at IS NOT NULL")
    return daily_peak(moves, ["station"], "at", "change").select(
        "station", "date", F.col("added").alias("departures"), F.col("removed").alias("arrivals"), F.greatest("peak", F.lit(0)).alias("bikes_needed"))


def run_peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_trips_under_way(clean_trips(read_table(spark, data_dir, TAXI_TRIPS)))


def run_station_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_rebalancing(read_table(spark, data_dir, BIKE_RIDES))
