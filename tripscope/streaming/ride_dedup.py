"""Bike-ride exports ingested as a stream, each ride stored once.

Seen ride ids are kept in the state store (no watermark, so late rides are
never dropped and a ride seen months ago is still recognised).  At large
scale the RocksDB state store provider keeps that state on local disk
instead of the executor heap.

Spark's streaming de-duplication sends every row to the task owning its
key, so a ride copied very many times would land in one task.  Copies are
therefore collapsed first inside each Arrow batch of each input task (a
vectorised, stateless step), and only the survivors are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripscope.schemas import BIKE_RIDE_SCHEMA
from tripscope.session import work_dir
from tripscope.sources.tables import BIKE_RIDES, table_path
from tripscope.streaming.sources import file_stream, table_stream_location


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

def first_row_per_key(key: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that keeps the first row of each ``key``
    value within every Arrow batch.

    It is returned as a closure that refers only to pyarrow, so Spark ships
    it to executors by value and they need not have this package installed.
    """
    def keep_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows < 2:
                yield batch
                continue
            keys = pa.table({"k": batch.column(batch.schema.get_field_index(key)),
                             "i": pa.array(range(batch.num_rows), pa.int64())})
            first = (keys.group_by("k", use_threads=False).aggregate([("i", "min")])
                     .column("i_min").combine_chunks())
            yield batch.take(pc.take(first, pc.sort_indices(first)))
    return keep_first


def collapse_copies(df: DataFrame, key: str) -> DataFrame:
    """``df`` with repeated ``key`` values collapsed inside each Arrow batch
    of each task, before any shuffle.  Only right when rows sharing a key
    are copies; a later de-duplication on ``key`` finishes the job."""
    return df.mapInArrow(first_row_per_key(key), df.schema)


def start_ride_dedup(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                     glob: str | None = None, max_files_per_trigger: int | None = None,
                     available_now: bool = True, collapse_first: bool = True) -> StreamingQuery:
    """Append each ride not stored before to the Parquet table at
    ``table_dir``; ``collapse_first`` collapses copies before the shuffle."""
    rides = file_stream(spark, source, BIKE_RIDE_SCHEMA, glob, max_files_per_trigger)
    if collapse_first:
        rides = collapse_copies(rides, "ride_id")
    writer = (rides.dropDuplicates(["ride_id"]).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    # Every ride id is remembered: on local disk, not in the executors' heap.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return writer.start(table_dir)


def run_stream_ride_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "ride-dedup")
    source, glob = table_stream_location(spark, table_path(data_dir, BIKE_RIDES))
    query = start_ride_dedup(spark, source, f"{base}/rides",
                             f"{base}/checkpoint", glob=glob)
    query.awaitTermination()
    return spark.read.parquet(f"{base}/rides")
