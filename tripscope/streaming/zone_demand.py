"""Trip counts per pick-up zone and hour, kept up as files stream in.

Each micro-batch is counted on its own and written to its own folder, which a
replay of the batch replaces, so every trip counts once however late it is
and no state has to be held between batches. Readers add the batches up. A
compaction adds the batches since the last one to its sums, from which readers
then start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripscope.functions.timeslots import hour_start
from tripscope.operators.cleaning import clean_trips
from tripscope.schemas import RAW_TRIP_SCHEMA
from tripscope.session import work_dir
from tripscope.sources.tables import TAXI_TRIPS, table_path
from tripscope.sources.versions import latest_version
from tripscope.streaming.sources import file_stream, table_stream_location

KEYS = ["PULocationID", "window_start"]
PART_SCHEMA = "PULocationID bigint, window_start timestamp_ntz, trips bigint, fare_total double, batch_id bigint"


def zone_hour_counts(cleaned: DataFrame) -> DataFrame:
    """Trips and fare total per (pick-up zone, pick-up hour)."""
    return (cleaned.groupBy(F.col("PULocationID"),
                            hour_start("tpep_pickup_datetime").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_total")))


def start_zone_hour_demand(spark: SparkSession, source: str, table_dir: str,
                           checkpoint_dir: str, glob: str | None = None,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Count each micro-batch of trip files per (zone, hour) into the table at ``table_dir``."""
    cleaned = clean_trips(file_stream(spark, source, RAW_TRIP_SCHEMA, glob, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        zone_hour_counts(batch).write.mode("overwrite").parquet(f"{table_dir}/batches/batch_id={batch_id}")

    writer = cleaned.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _totals(spark: SparkSession, table_dir: str, last: int | None) -> DataFrame:
    """Totals per (zone, hour) up to batch ``last``: the latest compaction and only the batches after it.

    A batch starts when the one before it is complete, so all batches up to a complete one are.
    """
    done = latest_version(spark, f"{table_dir}/compacted", "upto")
    parts = spark.createDataFrame([], PART_SCHEMA)
    if last is not None:
        parts = spark.read.schema(PART_SCHEMA).parquet(f"{table_dir}/batches").where((F.col("batch_id") <= last) & (F.col("batch_id") > (-1 if done is None else done)))
    parts = parts.drop("batch_id")
    if done is not None:
        parts = parts.unionByName(spark.read.parquet(f"{table_dir}/compacted/upto={done}"))
    return parts.groupBy(*KEYS).agg(F.sum("trips").alias("trips"), F.sum("fare_total").alias("fare_total"))


def read_zone_hour_demand(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current totals per (zone, hour), without the batch that may just be being written."""
    return _totals(spark, table_dir, latest_version(spark, f"{table_dir}/batches", "batch_id"))


def compact_zone_hour_demand(spark: SparkSession, table_dir: str) -> None:
    """Add the batches since the last compaction to it, so that readers need not open each of them.

    Run it while the stream is stopped or not, but only one at a time. The batches stay where they are.
    """
    last = latest_version(spark, f"{table_dir}/batches", "batch_id")
    if last is not None and last != latest_version(spark, f"{table_dir}/compacted", "upto"):
        _totals(spark, table_dir, last).write.mode("overwrite").parquet(f"{table_dir}/compacted/upto={last}")


def run_stream_zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "zone-demand")
    source, glob = table_stream_location(spark, table_path(data_dir, TAXI_TRIPS))
    query = start_zone_hour_demand(spark, source, f"{base}/demand", f"{base}/checkpoint", glob=glob)
    query.awaitTermination()
    return read_zone_hour_demand(spark, f"{base}/demand")
