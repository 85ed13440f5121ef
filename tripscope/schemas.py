"""Declared schemas of the raw inputs and the column lists derived from them.

One declared schema per table: reads never infer types, and keys are cast
once, at ingestion.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip feed, column names and types as published.
RAW_TRIP_SCHEMA = T.StructType([
    T.StructField("VendorID", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.LongType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("Airport_fee", T.DoubleType()),
])
RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]

# Zone lookup as read from its CSV: every column is text.
ZONE_SCHEMA = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("LocationID", "Borough", "Zone", "service_zone")
])

# Zone lookup after ingestion: the key cast to a whole number once.
ZONE_LOOKUP_SCHEMA = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

# Scraped listings: 17 text columns, in file order.
HOUSING_COLUMNS = [
    "BROKERTITLE", "TYPE", "PRICE", "BEDS", "BATH", "PROPERTYSQFT", "ADDRESS",
    "STATE", "MAIN_ADDRESS", "ADMINISTRATIVE_AREA_LEVEL_2", "LOCALITY",
    "SUBLOCALITY", "STREET_NAME", "LONG_NAME", "FORMATTED_ADDRESS",
    "LATITUDE", "LONGITUDE",
]
HOUSING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in HOUSING_COLUMNS])

# One line of a downloaded hourly weather CSV file.
WEATHER_LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# Fields of one weather data line, in file order, all text.
WEATHER_FIELD_SCHEMA = "time STRING, temperature STRING, precipitation STRING, wind_speed STRING"

# Bike-share ride export.
BIKE_RIDE_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("rideable_type", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_station_id", T.StringType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_station_id", T.StringType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lng", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lng", T.DoubleType()),
    T.StructField("member_casual", T.StringType()),
])

# A text corpus, one row per line.
TEXT_LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

# Outline of each taxi zone as WKT, longitude before latitude.
ZONE_SHAPE_SCHEMA = T.StructType([
    T.StructField("LocationID", T.LongType()),
    T.StructField("geometry", T.StringType()),
])
