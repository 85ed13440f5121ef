"""Trips matched with weather readings, both arriving as streams in any order.

Each side waits in the state store for the other, so a trip gets its reading however late that arrives. Nothing tells
when a reading can no longer come, so the state is kept, on local disk and in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripscope.operators.cleaning import clean_trips, clean_weather
from tripscope.schemas import RAW_TRIP_SCHEMA, WEATHER_LINE_SCHEMA
from tripscope.session import work_dir
from tripscope.sources.tables import TAXI_TRIPS, WEATHER_LINES, table_path
from tripscope.streaming.ride_dedup import ROCKSDB
from tripscope.streaming.sources import file_stream, table_stream_location

READING = ["temperature", "precipitation", "weather_severity"]
# The trips of one hour are dealt over so many keys; each reading is copied to all of them.
SPREAD = 8


def match_readings(trips: DataFrame, lines: DataFrame, spread: int = SPREAD) -> DataFrame:
    """Cleaned trips with each distinct reading of their (date, hour) slot; works on streams and tables alike."""
    trips = clean_trips(trips)
    readings = clean_weather(lines).select("date", "hour", *READING).dropDuplicates()
    readings = readings.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    part = F.pmod(F.xxhash64("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount"), F.lit(spread)).cast("int")
    same = (F.col("pickup_date") == F.col("date")) & (F.col("pickup_hour") == F.col("hour")) & (F.col("trip_part") == F.col("part"))
    return trips.withColumn("trip_part", part).join(readings, same).select(*trips.columns, *READING)


def start_weather_match(spark: SparkSession, trips: tuple[str, str | None], lines: tuple[str, str | None], table_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append each match once to the Parquet table at ``table_dir``.

    ``trips`` and ``lines`` are the folders to watch, each with a file-name pattern or None. The checkpoint remembers the files read and
    both sides' waiting rows, so a restart neither loses nor repeats a match.
    """
    trip_files = file_stream(spark, trips[0], RAW_TRIP_SCHEMA, trips[1], max_files_per_trigger)
    line_files = file_stream(spark, lines[0], WEATHER_LINE_SCHEMA, lines[1], max_files_per_trigger)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    writer = (match_readings(trip_files, line_files).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_dir)


def run_stream_trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "weather-match")
    trips, lines = (table_stream_location(spark, table_path(data_dir, name)) for name in (TAXI_TRIPS, WEATHER_LINES))
    start_weather_match(spark, trips, lines, f"{base}/matches", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/matches")
