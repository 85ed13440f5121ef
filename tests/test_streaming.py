"""Streaming jobs over files landing in stages, with a stop and restart in
between: the final tables must equal the batch results, with no file lost
or read twice."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_match, spark_rows
from tripscope.operators.cleaning import clean_trips
from tripscope.session import work_dir
from tripscope.sources.tables import BIKE_RIDES, TAXI_TRIPS, read_table
from tripscope.streaming import ride_dedup, trip_ingest, zone_demand
from tripscope.streaming.zone_demand import zone_hour_counts


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _stage_files(df, staging, parts):
    """Write ``df`` as ``parts`` Parquet files, one per hash bucket of its rows."""
    bucketed = df.withColumn("_b", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    out = []
    for b in range(parts):
        folder = f"{staging}/bucket{b}"
        bucketed.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(folder)
        out.append(glob.glob(os.path.join(_local(folder), "*.parquet"))[0])
    return out


def _land(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(landing, os.path.basename(os.path.dirname(f)) + ".parquet"))


@pytest.fixture(scope="module")
def trip_files(spark, sf_dir):
    base = work_dir(spark, "stream-trips")
    return _stage_files(read_table(spark, sf_dir, TAXI_TRIPS), f"{base}/staging", 4)


def test_trip_ingest_resumes_without_loss_or_repeats(spark, sf_dir, trip_files):
    base = _local(work_dir(spark, "ingest-test"))
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    _land(trip_files[:2], landing)
    trip_ingest.start_trip_ingest(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    first = trip_ingest.read_ingested_trips(spark, table).count()
    _land(trip_files[2:], landing)
    trip_ingest.start_trip_ingest(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    trip_ingest.start_trip_ingest(spark, landing, table, ckpt).awaitTermination()
    got = trip_ingest.read_ingested_trips(spark, table)
    expected = clean_trips(read_table(spark, sf_dir, TAXI_TRIPS))
    assert 0 < first < got.count()
    assert got.columns == expected.columns
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_zone_hour_demand_survives_restart(spark, sf_dir, trip_files):
    base = _local(work_dir(spark, "zone-test"))
    landing, table, ckpt = f"{base}/landing", f"{base}/changes", f"{base}/ckpt"
    _land(trip_files[:1], landing)
    zone_demand.start_zone_hour_demand(spark, landing, table, ckpt).awaitTermination()
    _land(trip_files[1:], landing)
    zone_demand.start_zone_hour_demand(spark, landing, table, ckpt,
                                       max_files_per_trigger=2).awaitTermination()
    got = zone_demand.read_zone_hour_demand(spark, table)
    expected = zone_hour_counts(clean_trips(read_table(spark, sf_dir, TAXI_TRIPS)))
    assert got.columns == expected.columns
    assert_rows_match(spark_rows(got), spark_rows(expected), rel=1e-9)
    late = got.where(F.col("window_start") < F.lit("2031-01-01").cast("timestamp_ntz")).count()
    assert late > 0


def test_ride_dedup_keeps_each_ride_once(spark, sf_dir):
    base = _local(work_dir(spark, "dedup-test"))
    rides = read_table(spark, sf_dir, BIKE_RIDES)
    files = _stage_files(rides, f"{base}/staging", 3)
    landing, table, ckpt = f"{base}/landing", f"{base}/rides", f"{base}/ckpt"
    _land(files[:2], landing)
    ride_dedup.start_ride_dedup(spark, landing, table, ckpt).awaitTermination()
    _land(files[2:], landing)
    # A re-export repeating rides already stored must add nothing.
    shutil.copy(files[0], os.path.join(landing, "again.parquet"))
    ride_dedup.start_ride_dedup(spark, landing, table, ckpt).awaitTermination()
    got = spark.read.parquet(table)
    expected = rides.dropDuplicates(["ride_id"])
    assert got.count() == got.select("ride_id").distinct().count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def _forget_last_commit(checkpoint):
    """Make the last micro-batch look unfinished, as after a crash between
    writing its output and recording it in the checkpoint."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return int(os.path.basename(last))


def test_replayed_batch_is_not_applied_twice(spark, sf_dir, trip_files):
    base = _local(work_dir(spark, "replay-test"))
    landing = f"{base}/landing"
    _land(trip_files[:2], landing)
    trips_table, trips_ckpt = f"{base}/trips", f"{base}/trips_ckpt"
    zones_table, zones_ckpt = f"{base}/zones", f"{base}/zones_ckpt"
    trip_ingest.start_trip_ingest(spark, landing, trips_table, trips_ckpt).awaitTermination()
    zone_demand.start_zone_hour_demand(spark, landing, zones_table, zones_ckpt).awaitTermination()
    _forget_last_commit(trips_ckpt)
    _forget_last_commit(zones_ckpt)
    _land(trip_files[2:], landing)
    trip_ingest.start_trip_ingest(spark, landing, trips_table, trips_ckpt).awaitTermination()
    zone_demand.start_zone_hour_demand(spark, landing, zones_table, zones_ckpt).awaitTermination()
    expected = clean_trips(read_table(spark, sf_dir, TAXI_TRIPS))
    got = trip_ingest.read_ingested_trips(spark, trips_table)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert_rows_match(spark_rows(zone_demand.read_zone_hour_demand(spark, zones_table)),
                      spark_rows(zone_hour_counts(expected)), rel=1e-9)


def test_continuous_ingest_picks_up_new_files(spark, sf_dir, trip_files):
    base = _local(work_dir(spark, "continuous-test"))
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    _land(trip_files[:1], landing)
    query = trip_ingest.start_trip_ingest(spark, landing, table, ckpt, available_now=False)
    try:
        query.processAllAvailable()
        first = trip_ingest.read_ingested_trips(spark, table).count()
        _land(trip_files[1:], landing)
        query.processAllAvailable()
    finally:
        query.stop()
    got = trip_ingest.read_ingested_trips(spark, table)
    expected = clean_trips(read_table(spark, sf_dir, TAXI_TRIPS))
    assert 0 < first < got.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_first_row_per_key_in_each_batch():
    import pyarrow as pa

    batch = pa.record_batch({"ride_id": ["a", "b", "a", None, "c", "b", None],
                             "v": [1, 2, 3, 4, 5, 6, 7]})
    out = list(ride_dedup.first_row_per_key("ride_id")(iter([batch])))[0]
    assert out.to_pydict() == {"ride_id": ["a", "b", None, "c"], "v": [1, 2, 4, 5]}


def test_dedup_with_a_hot_group_of_copies(spark, sf_dir):
    base = _local(work_dir(spark, "hot-copies"))
    rides = read_table(spark, sf_dir, BIKE_RIDES)
    n = rides.count()
    hot = rides.limit(1)
    # One ride copied until its copies are a third of all rows.
    copies = (hot.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(n // 2))))
              .select(*rides.columns))
    files = _stage_files(rides.unionByName(copies), f"{base}/staging", 3)
    landing, table, ckpt = f"{base}/landing", f"{base}/rides", f"{base}/ckpt"
    _land(files, landing)
    ride_dedup.start_ride_dedup(spark, landing, table, ckpt).awaitTermination()
    got = spark.read.parquet(table)
    expected = rides.dropDuplicates(["ride_id"])
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_compacted_zone_demand_counts_each_trip_once(spark, sf_dir, trip_files):
    base = _local(work_dir(spark, "zone-compacted"))
    landing, table, ckpt = f"{base}/landing", f"{base}/demand", f"{base}/ckpt"
    _land(trip_files[:1], landing)
    zone_demand.start_zone_hour_demand(spark, landing, table, ckpt).awaitTermination()
    zone_demand.compact_zone_hour_demand(spark, table)
    _land(trip_files[1:], landing)
    zone_demand.start_zone_hour_demand(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    expected = spark_rows(zone_hour_counts(clean_trips(read_table(spark, sf_dir, TAXI_TRIPS))))
    assert_rows_match(spark_rows(zone_demand.read_zone_hour_demand(spark, table)), expected, rel=1e-9)
    zone_demand.compact_zone_hour_demand(spark, table)
    assert_rows_match(spark_rows(zone_demand.read_zone_hour_demand(spark, table)), expected, rel=1e-9)


def test_batch_step_runs_where_the_package_is_not_installed(tmp_path):
    import os
    import subprocess
    import sys

    from pyspark import cloudpickle

    payload = tmp_path / "step.pkl"
    payload.write_bytes(cloudpickle.dumps(ride_dedup.first_row_per_key("ride_id")))
    script = (
        "import sys, pyarrow as pa\n"
        "from pyspark import cloudpickle\n"
        "try:\n"
        "    import tripscope\n"
        "    sys.exit('package importable')\n"
        "except ImportError:\n"
        "    pass\n"
        "step = cloudpickle.loads(open(sys.argv[1], 'rb').read())\n"
        "batch = pa.record_batch({'ride_id': ['a', 'b', 'a'], 'v': [1, 2, 3]})\n"
        "print(list(step(iter([batch])))[0].to_pydict())\n")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script, str(payload)], cwd=tmp_path, env=env,
                         capture_output=True, text=True, timeout=120)
    assert out.returncode == 0, out.stderr
    assert out.stdout.strip() == "{'ride_id': ['a', 'b'], 'v': [1, 2]}"


def test_compaction_opens_only_newer_complete_batches(spark):
    folder = work_dir(spark, "compaction-test")
    batch = lambda zone: spark.createDataFrame([(zone, 1, 2.0)], "PULocationID long, trips long, fare_total double").select(
        "PULocationID", F.lit("2031-01-01").cast("timestamp_ntz").alias("window_start"), "trips", "fare_total")
    zones = lambda: sorted((r["PULocationID"], r["trips"]) for r in zone_demand.read_zone_hour_demand(spark, folder).collect())
    assert zones() == []
    for i in (0, 1):
        batch(i).write.parquet(f"{folder}/batches/batch_id={i}")
    zone_demand.compact_zone_hour_demand(spark, folder)
    batch(7).write.mode("overwrite").parquet(f"{folder}/batches/batch_id=0")  # not opened again
    batch(1).write.parquet(f"{folder}/batches/batch_id=2")
    batch(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/batches/batch_id=3")  # not complete yet
    assert zones() == [(0, 1), (1, 2)]
    zone_demand.compact_zone_hour_demand(spark, folder)
    assert zones() == [(0, 1), (1, 2)]
