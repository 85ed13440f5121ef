"""Taxi zones as neighbourhoods: what homes they have, and how people there travel in each kind of weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.parsing import parse_double
from tripscope.operators.aggregates import QUANTILE_ACCURACY
from tripscope.operators.cleaning import clean_housing, clean_trips, clean_weather
from tripscope.operators.joins import ZONE_BROADCAST_ROWS, bounded_broadcast
from tripscope.plans.demand_patterns import CALM
from tripscope.plans.integrated import integrated_from_raw
from tripscope.plans.listing_zones import listings_to_zones
from tripscope.session import checkpoint_root, work_dir
from tripscope.sources.sinks import sink_csv, sink_parquet
from tripscope.sources.tables import HOUSING_LISTINGS, TAXI_TRIPS, WEATHER_LINES, ZONE_SHAPES, read_table

# Home sizes closer to the overall mean than this (square feet) do not count as larger.
SIZE_MARGIN = 0.01
REPORT_SCHEMA = ("zone_id bigint, dominant_wealth string, weather_severity string, weather_hours bigint,"
                 " trip_count bigint, trips_per_hour double, demand_change_pct double")


def neighbourhood_profile(placed: DataFrame) -> DataFrame:
    """Per zone of cleaned, placed listings: their number, most common wealth bracket and type, median price and home size.

    ``size_class`` is Large where homes are larger on average than those in all zones together.
    """
    size = parse_double("PROPERTYSQFT")
    zones = (placed.where(F.col("zone_id").isNotNull()).groupBy("zone_id")
             .agg(F.count(F.lit(1)).alias("listings"),
                  F.mode("wealth_bracket", deterministic=True).alias("dominant_wealth"),
                  F.mode("TYPE", deterministic=True).alias("dominant_type"),
                  F.percentile_approx("PRICE", 0.5, QUANTILE_ACCURACY).alias("median_price"),
                  F.avg(size).alias("avg_sqft"), F.sum(size).alias("sqft"), F.count(size).alias("sized")))
    checkpoint_root(placed.sparkSession)
    zones = zones.checkpoint()  # a row for each zone; the listings are placed once for all that follows
    overall = zones.agg(F.try_divide(F.sum("sqft"), F.sum("sized"))).first()[0]
    zones = zones.drop("sqft", "sized")
    large = F.col("avg_sqft") > F.lit(overall).cast("double") + SIZE_MARGIN
    return zones.withColumn("size_class", F.when(large, "Large").when(F.col("avg_sqft").isNotNull(), "Small")).orderBy("zone_id")


def airport_travel_by_neighbourhood(joined: DataFrame, profile: DataFrame) -> DataFrame:
    """Trips and the share that end at an airport, by listing type and home size of the pick-up zone and by severity."""
    zones = bounded_broadcast(profile.select(F.col("zone_id").alias("PULocationID"), "dominant_type", "size_class"), ZONE_BROADCAST_ROWS)
    counted = (joined.groupBy("PULocationID", "weather_severity")
               .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("dropoff_zone").contains("Airport")).alias("airport_trips")))
    keys = ["dominant_type", "size_class", "weather_severity"]
    return (counted.join(zones, "PULocationID", "left").groupBy(*keys)
            .agg(F.sum("trips").alias("trips"), F.sum("airport_trips").alias("airport_trips"))
            .withColumn("airport_pct", 100 * F.col("airport_trips") / F.col("trips")).orderBy(*keys))


def weather_resilience(trips: DataFrame, weather: DataFrame, profile: DataFrame) -> DataFrame:
    """Trips per hour of each severity in every zone of ``profile``, and the change from calm hours."""
    slots = weather.select("date", "hour", "weather_severity").distinct()
    hours = slots.groupBy("weather_severity").agg(F.count(F.lit(1)).alias("weather_hours"))
    # A handful of severities, listed next to every zone.
    listed = hours.agg(F.collect_list(F.struct("weather_severity", "weather_hours"))).first()[0]
    kinds = F.array(*(F.struct(F.lit(k["weather_severity"]).alias("weather_severity"), F.lit(k["weather_hours"]).cast("bigint").alias("weather_hours")) for k in listed))
    grid = profile.select("zone_id", "dominant_wealth", F.inline(kinds)) if listed else profile.select("zone_id", "dominant_wealth").crossJoin(hours.limit(0))
    counts = (trips.groupBy(F.col("PULocationID").alias("zone_id"), F.col("pickup_date").alias("date"), F.col("pickup_hour").alias("hour"))
              .count().join(slots, ["date", "hour"]).groupBy("zone_id", "weather_severity").agg(F.sum("count").alias("trip_count")))
    rows = (grid.join(counts, ["zone_id", "weather_severity"], "left").fillna(0, ["trip_count"])
            .withColumn("trips_per_hour", F.col("trip_count") / F.col("weather_hours")))
    calm = rows.where(F.col("weather_severity") == CALM).select("zone_id", F.col("trips_per_hour").alias("calm"))
    return (rows.join(calm, "zone_id", "left")
            .withColumn("demand_change_pct", 100 * (F.try_divide("trips_per_hour", "calm") - 1))
            .select(*(c.split()[0] for c in REPORT_SCHEMA.split(", "))).orderBy("zone_id", "weather_severity"))


def write_weather_resilience(trips: DataFrame, weather: DataFrame, placed: DataFrame, out_dir: str) -> DataFrame:
    """Write the zone profile to ``profile`` and the resilience report as CSV to ``report``; returns the report."""
    spark = trips.sparkSession
    sink_parquet(neighbourhood_profile(placed), f"{out_dir}/profile")
    sink_parquet(weather_resilience(trips, weather, spark.read.parquet(f"{out_dir}/profile")), f"{out_dir}/rows")
    report = spark.read.parquet(f"{out_dir}/rows").orderBy("zone_id", "weather_severity")
    sink_csv(report, f"{out_dir}/report", single_file=True)
    return report


def _placed(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings_to_zones(clean_housing(read_table(spark, data_dir, HOUSING_LISTINGS)), read_table(spark, data_dir, ZONE_SHAPES), wkt_col="geometry")


def run_neighbourhood_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbourhood_profile(_placed(spark, data_dir))


def run_airport_travel_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_travel_by_neighbourhood(integrated_from_raw(spark, data_dir), neighbourhood_profile(_placed(spark, data_dir)))


def run_neighbourhood_weather_resilience(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_weather_resilience(clean_trips(read_table(spark, data_dir, TAXI_TRIPS)), clean_weather(read_table(spark, data_dir, WEATHER_LINES)),
                                    _placed(spark, data_dir), work_dir(spark, "weather-resilience"))
