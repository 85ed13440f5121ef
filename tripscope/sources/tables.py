"""The raw input tables, read by name from a data folder.

A data folder holds one Parquet file or folder per table, named
``<table>.parquet``: taxi_trips, taxi_zones, weather_lines,
housing_listings, bike_rides, corpus_lines, zone_shapes and events.  Reads are lazy, so later
projections and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.schemas import (
    BIKE_RIDE_SCHEMA, HOUSING_SCHEMA, RAW_TRIP_SCHEMA, TEXT_LINE_SCHEMA, WEATHER_LINE_SCHEMA,
    ZONE_SCHEMA, ZONE_SHAPE_SCHEMA,
)

TAXI_TRIPS = "taxi_trips"
TAXI_ZONES = "taxi_zones"
WEATHER_LINES = "weather_lines"
HOUSING_LISTINGS = "housing_listings"
BIKE_RIDES = "bike_rides"
CORPUS_LINES = "corpus_lines"
ZONE_SHAPES = "zone_shapes"
EVENTS = "events"

# Declared schemas of the raw tables: reads skip schema discovery, and a
# file whose types drifted fails loudly instead of changing the reports.
DECLARED = {
    TAXI_TRIPS: RAW_TRIP_SCHEMA,
    TAXI_ZONES: ZONE_SCHEMA,
    ZONE_SHAPES: ZONE_SHAPE_SCHEMA,
    WEATHER_LINES: WEATHER_LINE_SCHEMA,
    HOUSING_LISTINGS: HOUSING_SCHEMA,
    BIKE_RIDES: BIKE_RIDE_SCHEMA,
    CORPUS_LINES: TEXT_LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of a data folder, with its declared schema when
    the table is one of the known inputs."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(data_dir, name))
