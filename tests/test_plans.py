"""Physical plans: the integrated trips are joined by broadcast without
shuffling trips, filters and column pruning reach the Parquet scan, and no
plan evaluates Python per row."""

import contextlib
import io
import re

import pytest

from tripscope.plans import integrated, wealth_weather, words


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_integrated_trips_join_by_broadcast(spark, sf_dir):
    plan = _plan(wealth_weather.run_demand_by_wealth_weather(spark, sf_dir))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 4
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
    assert "GreaterThan(fare_amount,0.0)" in plan and "GreaterThan(trip_distance,0.0)" in plan
    trip_scan = [line for line in plan.splitlines()
                 if line.startswith("ReadSchema:") and "tpep_pickup_datetime" in line][0]
    assert "tip_amount" not in trip_scan and "VendorID" not in trip_scan


@pytest.mark.parametrize("fn", [
    integrated.run_integrated_trips, wealth_weather.run_hourly_demand_by_wealth_weather,
    wealth_weather.run_speed_distribution_by_weather,
    words.run_top_words,
])
def test_no_python_or_pairwise_operators(spark, sf_dir, fn):
    plan = _plan(fn(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin", "SortMergeJoin"):
        assert node not in plan


def test_oversized_dimensions_fall_back_to_shuffle_joins(spark, sf_dir):
    from tests.compare import assert_rows_match, spark_rows
    from tripscope.operators.cleaning import clean_housing, clean_trips, clean_weather
    from tripscope.sources.tables import read_table

    def report(**caps):
        trips = clean_trips(read_table(spark, sf_dir, "taxi_trips"))
        weather = clean_weather(read_table(spark, sf_dir, "weather_lines"))
        profile = integrated.area_profile(clean_housing(read_table(spark, sf_dir, "housing_listings")))
        joined = integrated.integrate_trips(trips, weather, read_table(spark, sf_dir, "taxi_zones"),
                                            profile, **caps)
        return wealth_weather.operations_by_weather(joined)

    small = report(series_cap=10, zone_cap=10)
    # Without the hint the planner's own size estimate would still broadcast
    # these small tables; turn it off to see the shuffle fallback.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(small)
        rows = spark_rows(small)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert len(re.findall(r"^\(\d+\) SortMergeJoin", plan, re.M)) == 3
    assert_rows_match(rows, spark_rows(report()), ordered=True)


def test_byte_cap_withholds_the_hint(spark):
    from tripscope.operators.joins import bounded_broadcasts
    wide = spark.createDataFrame([(i, "x" * 1000) for i in range(50)], "k int, note string")
    narrow = spark.createDataFrame([(i,) for i in range(50)], "k int")
    fact = spark.range(100).withColumnRenamed("id", "k")
    wide_side, narrow_side = bounded_broadcasts((wide, 1000), (narrow, 1000), max_bytes=10_000)
    assert "BroadcastHashJoin" in _plan(fact.join(narrow_side, "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in _plan(fact.join(wide_side, "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
