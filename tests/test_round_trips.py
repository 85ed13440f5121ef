"""Exact round trips: the bike export through CSV to Parquet, and the keyed
weather table under repeated and reordered merges."""

from pyspark.sql import functions as F

from tripscope.operators.cleaning import clean_weather
from tripscope.plans import bike_reports, weather_series
from tripscope.session import work_dir
from tripscope.sources.sinks import sink_csv
from tripscope.sources.tables import BIKE_RIDES, WEATHER_LINES, read_table


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bike_csv_to_parquet_keeps_every_ride(spark, sf_dir):
    rides = read_table(spark, sf_dir, BIKE_RIDES)
    base = work_dir(spark, "bike-round-trip")
    sink_csv(rides, f"{base}/csv")
    report = bike_reports.csv_to_parquet(spark, f"{base}/csv", f"{base}/parquet").first()
    n = rides.count()
    assert (report["rows_inferred"], report["rows_declared"], report["rows_parquet"]) == (n, n, n)
    assert report["csv_bytes"] > 0 and report["parquet_bytes"] > 0
    copy = spark.read.parquet(f"{base}/parquet")
    assert copy.schema == rides.schema
    assert _same_rows(copy, rides)
    tabbed = (F.col("start_station_name").endswith("\t") | F.col("end_station_name").endswith("\t"))
    assert copy.where(tabbed).count() == rides.where(tabbed).count() > 0


def test_weather_merge_is_idempotent_and_order_free(spark, sf_dir):
    lines = read_table(spark, sf_dir, WEATHER_LINES)
    path = f"{work_dir(spark, 'weather-merge')}/hours"
    first = weather_series.upsert_weather_hours(spark, lines, path).collect()
    parsed = clean_weather(lines, keep_source=True)
    # Merge every file again, newest first: nothing may change.
    files = [r[0] for r in parsed.select("source_file").distinct()
             .orderBy(F.desc("source_file")).collect()]
    for name in files:
        weather_series.upsert_weather_hours(spark, lines.where(F.col("source_file") == name), path)
    again = weather_series.read_weather_hours(spark, path)
    assert _same_rows(again, spark.createDataFrame(first, again.schema))
    keys = again.groupBy("date", "hour").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_weather_merge_keeps_hours_of_earlier_runs(spark, sf_dir):
    lines = read_table(spark, sf_dir, WEATHER_LINES)
    path = f"{work_dir(spark, 'weather-incremental')}/hours"
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    weather_series.upsert_weather_hours(spark, lines.where(F.col("source_file") == files[0]), path)
    for name in files[1:]:
        weather_series.upsert_weather_hours(spark, lines.where(F.col("source_file") == name), path)
    incremental = weather_series.read_weather_hours(spark, path)
    once = weather_series.upsert_weather_hours(
        spark, lines, f"{work_dir(spark, 'weather-once')}/hours")
    assert _same_rows(incremental, once)


def test_failed_weather_write_loses_no_hour(spark, sf_dir):
    lines = read_table(spark, sf_dir, WEATHER_LINES)
    path = f"{work_dir(spark, 'weather-broken')}/hours"
    before = weather_series.upsert_weather_hours(spark, lines, path).collect()
    late = lines.limit(1).select("source_file", "line_no", F.raise_error(F.lit("disk full")).cast("string").alias("value"))
    try:
        weather_series.upsert_weather_hours(spark, late, path)
        raise AssertionError("the write should have failed")
    except Exception as error:
        assert "disk full" in str(error)
    after = weather_series.read_weather_hours(spark, path)
    assert _same_rows(after, spark.createDataFrame(before, after.schema))
