"""Continuous ingestion of trip files into the cleaned trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripscope.operators.cleaning import clean_trips
from tripscope.schemas import RAW_TRIP_SCHEMA
from tripscope.session import work_dir
from tripscope.sources.tables import TAXI_TRIPS, table_path
from tripscope.streaming.sources import file_stream, table_stream_location


def start_trip_ingest(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                      glob: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Clean each new trip file exactly as the batch cleaning does and
    append the rows to the Parquet table at ``table_dir``.

    The file sink records committed files in the table's own log, and the
    checkpoint records which source files were read, so after a restart no
    file is lost or read twice.  ``available_now`` processes what has landed
    and stops; otherwise the query keeps running.
    """
    cleaned = clean_trips(file_stream(spark, source, RAW_TRIP_SCHEMA, glob, max_files_per_trigger))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_dir)


def read_ingested_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of the ingested table."""
    return spark.read.parquet(table_dir)


def run_incremental_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "trip-ingest")
    source, glob = table_stream_location(spark, table_path(data_dir, TAXI_TRIPS))
    query = start_trip_ingest(spark, source, f"{base}/cleaned_trips",
                              f"{base}/checkpoint", glob=glob)
    query.awaitTermination()
    return read_ingested_trips(spark, f"{base}/cleaned_trips")
