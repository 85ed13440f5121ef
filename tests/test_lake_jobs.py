"""Batch jobs that write the lake, report files, catalog objects and
partitioned tables: their returned rows against their SQL statements, and what
they leave on disk."""

import glob
import os

from pyspark.sql import functions as F

from tests.compare import check_against_sql, spark_rows
from tripscope.plans import lake
from tripscope.plans.sql import query_sql
from tripscope.session import work_dir


def test_prepare_lake_counts_and_overwrites(spark, sf_dir, duck):
    raw = lake.read_raw_inputs(spark, sf_dir)
    out = f"{work_dir(spark, 'lake-test')}/lake"
    first = lake.prepare_lake(spark, *raw, out)
    check_against_sql(first, duck, query_sql("prepare_lake"))
    second = lake.prepare_lake(spark, *raw, out)
    assert sorted(spark_rows(second)) == sorted(spark_rows(first))
    cleaned = spark.read.parquet(f"{out}/cleaned_trips")
    check_against_sql(cleaned, duck, query_sql("clean_trips"))


def test_wealth_weather_reports_files_and_cells(spark, sf_dir, duck):
    base = work_dir(spark, "reports-test")
    lake.prepare_lake(spark, *lake.read_raw_inputs(spark, sf_dir), f"{base}/lake")
    cells = lake.write_wealth_weather_reports(spark, f"{base}/lake", f"{base}/reports")
    check_against_sql(cells, duck, query_sql("wealth_weather_reports"), rel=1e-9)
    for name in lake.REPORT_SCHEMAS:
        files = glob.glob(os.path.join(f"{base}/reports", name, "*.csv"))
        assert len(files) == 1
        with open(files[0]) as fh:
            lines = fh.read().splitlines()
        assert lines[0].split(",")[-1] in {"trip_count", "avg_tip_percentage", "airport_trips",
                                           "avg_duration_min", "avg_speed_mph"}
        if name == "airport_trips_by_wealth_weather":
            assert lines[1].startswith(",")  # the null tier sorts first, written empty


def test_reports_from_partials_match_the_separate_queries(spark, sf_dir):
    from tests.compare import assert_rows_match
    from tripscope.plans import integrated, wealth_weather

    joined = integrated.run_integrated_trips(spark, sf_dir).cache()
    derived = lake.reports_from_partials(lake.report_partials(joined))
    for name, direct in [
        ("demand_by_wealth_weather", wealth_weather.demand_by_wealth_weather),
        ("tips_by_wealth_weather", wealth_weather.tips_by_wealth_weather),
        ("airport_trips_by_wealth_weather", wealth_weather.airport_trips_by_wealth_weather),
        ("fare_rate_by_wealth_weather", wealth_weather.fare_rate_by_wealth_weather),
        ("operations_by_weather", wealth_weather.operations_by_weather),
    ]:
        expected = direct(joined)
        assert derived[name].columns == expected.columns
        assert_rows_match(spark_rows(derived[name]), spark_rows(expected), ordered=True)
    joined.unpersist()


def test_catalog_demand_report(spark, sf_dir, duck):
    check_against_sql(lake.run_catalog_demand_report(spark, sf_dir), duck,
                      query_sql("catalog_demand_report"), ordered=True)


def test_partitioned_trip_lake(spark, sf_dir, duck):
    check_against_sql(lake.run_partitioned_trip_lake(spark, sf_dir), duck,
                      query_sql("partitioned_trip_lake"), ordered=True)


def test_partition_rewrite_replaces_only_its_months(spark, sf_dir):
    trips = lake.clean_trips(lake.read_table(spark, sf_dir, "taxi_trips"))
    path = f"{work_dir(spark, 'months-test')}/trips"
    full = {r["pickup_month"]: r["rows"] for r in lake.write_partitioned_trips(spark, trips, path).collect()}
    one = trips.where(F.date_format("tpep_pickup_datetime", "yyyy-MM") == "2031-02")
    again = lake.write_partitioned_trips(spark, one, path).collect()
    assert [(r["pickup_month"], r["rows"]) for r in again] == [("2031-02", full["2031-02"])]
    total = spark.read.parquet(path).count()
    assert total == sum(full.values())


def test_bounded_files_per_month_keep_every_row(spark, sf_dir):
    import glob

    trips = lake.clean_trips(lake.read_table(spark, sf_dir, "taxi_trips"))
    plain = f"{work_dir(spark, 'months-plain')}/trips"
    bucketed = f"{work_dir(spark, 'months-bucketed')}/trips"
    expected = lake.write_partitioned_trips(spark, trips, plain).collect()
    got = lake.write_partitioned_trips(spark, trips, bucketed, files_per_month=3).collect()
    assert got == expected
    local = bucketed.removeprefix("file:")
    months = glob.glob(f"{local}/pickup_month=*")
    assert len(months) == len(expected)
    for month in months:
        assert 1 <= len(glob.glob(f"{month}/*.parquet")) <= 3
    a, b = spark.read.parquet(plain), spark.read.parquet(bucketed).select(*spark.read.parquet(plain).columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fare_by_payment_job(spark, sf_dir, duck):
    check_against_sql(lake.run_fare_by_payment(spark, sf_dir), duck,
                      query_sql("fare_by_payment"), ordered=True)


def test_fare_by_payment_sql_form_agrees(spark, sf_dir):
    trips = lake.read_table(spark, sf_dir, "taxi_trips")
    frame, sql = lake.fare_by_payment(trips), lake.fare_by_payment_sql(spark, trips)
    assert frame.columns == sql.columns
    assert spark_rows(frame) == spark_rows(sql)
