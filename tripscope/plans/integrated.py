"""The integrated trip table: cleaned trips joined to the hour's weather,
both zones and the pick-up borough's wealth tier.

Plan shape: every dimension is small and broadcast (zones and weather after
a size check; the area profile by construction, one row per borough), so
the trip scan, its filters and all four joins run in one stage and trips
are never shuffled before the report's aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.labels import BOROUGH_RULES, UNKNOWN_BOROUGH, keyword_classify
from tripscope.operators.aggregates import QUANTILE_ACCURACY
from tripscope.operators.cleaning import (
    canonical_zone_keys, clean_housing, clean_trips, clean_weather, zone_lookup,
)
from tripscope.operators.joins import (
    SERIES_BROADCAST_ROWS, ZONE_BROADCAST_ROWS, bounded_broadcasts, join_area_profile,
    join_role_dimension, join_time_bucket,
)
from tripscope.schemas import RAW_TRIP_COLUMNS
from tripscope.sources.tables import (
    HOUSING_LISTINGS, TAXI_TRIPS, TAXI_ZONES, WEATHER_LINES, read_table,
)

CLEAN_TRIP_COLUMNS = RAW_TRIP_COLUMNS + ["duration_min", "pickup_date", "pickup_hour"]
INTEGRATED_COLUMNS = CLEAN_TRIP_COLUMNS + [
    "temperature", "precipitation", "weather_severity",
    "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone", "pickup_wealth",
]


def with_borough(housing: DataFrame, rules=BOROUGH_RULES) -> DataFrame:
    """Cleaned listings with a ``borough`` from their sublocality, Unknown
    listings dropped."""
    return (housing.withColumn("borough", keyword_classify("SUBLOCALITY", rules, UNKNOWN_BOROUGH))
            .where(F.col("borough") != UNKNOWN_BOROUGH))


def area_profile(housing: DataFrame, rules=BOROUGH_RULES) -> DataFrame:
    """One row per borough: its most common wealth bracket (ties to the
    lowest label) and its approximate median price.

    At most one row per borough rule, so the result is safe to broadcast.
    """
    return (with_borough(housing, rules)
            .groupBy("borough")
            .agg(F.mode("wealth_bracket", deterministic=True).alias("dominant_wealth"),
                 F.percentile_approx("PRICE", 0.5, QUANTILE_ACCURACY).alias("median_price")))


def integrate_trips(trips: DataFrame, weather: DataFrame, zones: DataFrame,
                    profile: DataFrame, series_cap: int = SERIES_BROADCAST_ROWS,
                    zone_cap: int = ZONE_BROADCAST_ROWS) -> DataFrame:
    """Join cleaned trips, cleaned weather, the raw zone table and the area
    profile.

    Trips without a weather hour or without both zones are dropped (hour 24
    never matches); a weather hour present twice doubles its trips.
    ``pickup_wealth`` is null when the pick-up borough has no profile row.
    Weather and zones are broadcast when they hold at most ``series_cap`` and
    ``zone_cap`` rows; a larger side is joined by shuffle instead.
    """
    hours = weather.select("date", "hour", "temperature", "precipitation", "weather_severity")
    keyed = canonical_zone_keys(zones).select("zone_key", "Borough", "Zone")
    hours, keyed = bounded_broadcasts((hours, series_cap), (keyed, zone_cap))
    with_weather = join_time_bucket(
        trips, hours, columns=["temperature", "precipitation", "weather_severity"], max_rows=None)
    with_zones = join_role_dimension(
        with_weather, keyed, "zone_key",
        {"PULocationID": {"Borough": "pickup_borough", "Zone": "pickup_zone"},
         "DOLocationID": {"Borough": "dropoff_borough", "Zone": "dropoff_zone"}},
        max_rows=None)
    return (join_area_profile(with_zones, profile, "pickup_borough", "borough",
                              {"dominant_wealth": "pickup_wealth"})
            .select(*INTEGRATED_COLUMNS))


def integrated_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrated trips computed from the raw tables of a data folder."""
    trips = clean_trips(read_table(spark, data_dir, TAXI_TRIPS))
    weather = clean_weather(read_table(spark, data_dir, WEATHER_LINES))
    zones = read_table(spark, data_dir, TAXI_ZONES)
    profile = area_profile(clean_housing(read_table(spark, data_dir, HOUSING_LISTINGS)))
    return integrate_trips(trips, weather, zones, profile)


def run_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(read_table(spark, data_dir, TAXI_TRIPS))


def run_clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_weather(read_table(spark, data_dir, WEATHER_LINES))


def run_clean_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_housing(read_table(spark, data_dir, HOUSING_LISTINGS))


def run_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_lookup(read_table(spark, data_dir, TAXI_ZONES))


def run_area_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_profile(clean_housing(read_table(spark, data_dir, HOUSING_LISTINGS)))


def run_integrated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrated_from_raw(spark, data_dir)
