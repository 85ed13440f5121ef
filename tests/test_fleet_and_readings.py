"""The latest weather of each trip, trips under way and bikes needed, against their SQL and small worked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import check_against_sql
from tests.conftest import duck_for
from tripscope.operators import as_of
from tripscope.operators.running import daily_peak
from tripscope.plans import fleet, weather_series
from tripscope.plans.sql import query_sql

CASES = [("trips_with_latest_weather", weather_series.run_trips_with_latest_weather), ("peak_trips_under_way", fleet.run_peak_trips_under_way),
         ("station_rebalancing", fleet.run_station_rebalancing)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn", CASES)
def test_matches_query_sql(spark, data_root, name, fn, scale):
    folder = f"{data_root}/{scale}"
    check_against_sql(fn(spark, folder), duck_for(folder), query_sql(name))


def _times(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return df.select(*(F.col(c).cast("timestamp_ntz").alias(c) if c in ("at", "seen", "s", "e") else c for c in df.columns))


def test_readings_carry_over_gaps_of_any_length(spark, monkeypatch):
    monkeypatch.setattr(as_of, "RANGE_HOURS", 5)
    readings = _times(spark, [("2031-01-01 00:00:00", 1.0, 1), ("2031-01-01 00:20:00", None, 1), ("2031-01-01 00:40:00", 3.0, 1), ("2031-01-01 00:40:00", 4.0, 2),
                              ("2031-02-20 12:30:00", 5.0, 1), (None, 9.0, 9)], "seen string, v double, line int")
    cases = [("2030-12-31 23:59:59", None), ("2031-01-01 00:00:00", 1.0), ("2031-01-01 00:19:59", 1.0), ("2031-01-01 00:30:00", None), ("2031-01-01 00:40:00", 4.0),
             ("2031-01-31 07:00:00", 4.0), ("2031-02-20 12:29:59", 4.0), ("2031-02-20 12:30:00", 5.0), ("2035-01-01 00:00:00", 5.0), (None, None)]
    facts = _times(spark, [(i, at) for i, (at, _) in enumerate(cases)] * 2, "i int, at string")
    got = as_of.latest_reading(facts, "at", readings, "seen", ["line"], {"v": "value", "seen": "seen"}).orderBy("i").collect()
    assert [r["value"] for r in got] == [v for _, v in cases for _ in range(2)]
    assert [r["seen"] is None for r in got[::2]] == [True] + [False] * 8 + [True]
    shuffled = as_of.latest_reading(facts, "at", readings, "seen", ["line"], {"v": "value", "seen": "seen"}, max_rows=0)
    assert sorted(map(str, shuffled.collect())) == sorted(map(str, got))
    assert as_of.latest_reading(facts, "at", readings.limit(0), "seen", ["line"], {"v": "value"}).where("value IS NULL").count() == 20


def test_trips_past_midnight_and_back_to_back(spark):
    rows = [(1, "2031-01-01 23:50:00", "2031-01-02 00:10:00"), (1, "2031-01-01 23:55:00", "2031-01-02 00:00:00"), (1, "2031-01-02 00:10:00", "2031-01-02 00:20:00"),
            (1, "2031-01-02 09:00:00", "2031-01-02 09:30:00"), (2, "2031-01-01 10:00:00", "2031-01-01 11:00:00"), (2, "2031-01-01 11:00:00", "2031-01-01 12:00:00")]
    trips = _times(spark, rows, "PULocationID long, s string, e string").withColumnsRenamed({"s": "tpep_pickup_datetime", "e": "tpep_dropoff_datetime"})
    got = {(r[0], r[1].day): (r[2], r[3]) for r in fleet.peak_trips_under_way(trips).collect()}
    assert got == {(1, 1): (2, dt.datetime(2031, 1, 1, 23, 55)), (1, 2): (1, dt.datetime(2031, 1, 2)), (2, 1): (1, dt.datetime(2031, 1, 1, 10))}


def test_bikes_needed(spark):
    rides = [("a", "2031-01-01 08:00:00", None, None), ("b", "2031-01-01 09:00:00", None, None), ("b", "2031-01-01 09:00:00", None, None), ("c", None, "S", "2031-01-01 08:30:00"),
             ("d", "2031-01-01 10:00:00", "S", "2031-01-02 07:00:00")]
    df = _times(spark, [(i, "S", s, "x", t, e) for i, s, t, e in rides], "ride_id string, start_station_name string, s string, x string, end_station_name string, e string")
    got = fleet.station_rebalancing(df.withColumnsRenamed({"s": "started_at", "e": "ended_at"})).orderBy("date").collect()
    assert [tuple(r)[2:] for r in got] == [(3, 1, 2), (0, 1, 0)]


def test_odd_rides(spark):
    rides = [("a", None, "2031-01-01 08:00:00", None, "2031-01-01 08:10:00"), ("b", "S", None, "T", None), ("c", "", "2031-01-01 09:00:00", " ", "2031-01-01 08:59:59"),
             (None, "S", "2031-01-01 23:59:59", "S", "2031-01-01 23:59:59"), (None, "S", "2031-01-01 23:59:59", "S", "2031-01-01 23:59:59"),
             ("d", "S", "2031-01-01 23:59:59", "T", "2031-01-02 00:00:00"), ("e", "T", "2031-01-02 00:00:00", "S", "2031-01-01 10:00:00"), ("f", "T", "2031-01-02 05:00:00", None, None)]
    df = _times(spark, rides, "ride_id string, start_station_name string, s string, end_station_name string, e string").withColumnsRenamed({"s": "started_at", "e": "ended_at"})
    got = sorted((r[0], r[1].day, *r[2:]) for r in fleet.station_rebalancing(df).collect())
    assert got == [("", 1, 1, 0, 1), (" ", 1, 0, 1, 0), ("S", 1, 2, 2, 0), ("T", 2, 2, 1, 1)]
    assert fleet.station_rebalancing(df.limit(0)).count() == 0


def test_daily_peak_of_null_keys_and_equal_heights(spark):
    rows = [(None, "2031-01-01 05:10:00", 2), (None, "2031-01-01 05:20:00", -2), (None, "2031-01-01 07:00:00", 1), (None, "2031-01-01 07:00:00", 1), (None, "2031-01-01 07:00:01", -3),
            (1, "2031-01-01 05:10:00", -4), (1, "2031-01-01 06:10:00", 1)]
    got = {r[0]: tuple(r)[2:] for r in daily_peak(_times(spark, rows, "k int, at string, n int"), ["k"], "at", "n").collect()}
    assert got == {None: (2, dt.datetime(2031, 1, 1, 5, 10), 4, 5), 1: (-3, dt.datetime(2031, 1, 1, 6, 10), 1, 4)}


def test_rides_are_shuffled_three_times(spark, sf_dir):
    """By ride to drop copies, by station and hour, and as sums of hours by station and date; no join puts counts and peaks together."""
    plan = fleet.run_station_rebalancing(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3 and "Join" not in plan
