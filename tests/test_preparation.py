"""Exact quantiles against sorted lists, the preparation report against its SQL, and weather columns found by header."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import check_against_sql
from tests.conftest import duck_for
from tripscope.operators.aggregates import group_median
from tripscope.operators.cleaning import weather_by_header
from tripscope.operators.quantiles import column_quantiles, exact_quantiles
from tripscope.plans import data_prep, preparation, weather_series
from tripscope.plans.sql import query_sql


@pytest.mark.parametrize("name,fn", [("preparation_report", preparation.run_preparation_report), ("weather_by_header", weather_series.run_weather_by_header)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_query_sql(spark, data_root, name, fn, scale):
    folder = f"{data_root}/{scale}"
    check_against_sql(fn(spark, folder), duck_for(folder), query_sql(name))


def test_exact_quantiles_equal_sorted_lists(spark):
    rng = random.Random(1)
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    groups = {"a": [rng.gauss(0, 1e6) for _ in range(30_000)], "b": [3.0] * 20_000 + [float(i) for i in range(10_001)], "c": [7.0], None: [1.0, 2.0], "d": []}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("a", None), ("d", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(8)
    got = {(r["k"], r["probability"]): r["value"] for r in exact_quantiles(df, "v", probs, ["k"]).collect()}
    rank = lambda p, n: max(1, math.ceil(round(p * n, 6)))
    assert got == {(k, p): sorted(v)[rank(p, len(v)) - 1] for k, v in groups.items() if v for p in probs}
    medians = {r["k"]: r["m"] for r in group_median(df, ["k"], "v", "m", exact=True).collect()}
    assert medians == {k: sorted(v)[rank(0.5, len(v)) - 1] if v else None for k, v in groups.items()}
    assert column_quantiles(df.where("k = 'd'"), "v", [0.5], exact=True) == [None]


def test_measured_rows_are_not_brought_together_by_measure(spark):
    trips = spark.range(100).select(*(F.col("id").cast("double").alias(m) for m in preparation.MEASURES["trips"]))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = preparation.measure_profile({("trips", "before"): trips, ("trips", "after"): trips})
        plan = report._jdf.queryExecution().executedPlan().toString()
        # Only the counts and the quartiles, a row for each measure, are merged; all values meet their ranges by broadcast.
        assert (plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")) == (2, 1)
        assert {(r["q1"], r["median"], r["q3"]) for r in report.collect()} == {(24.0, 49.0, 74.0)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_exact_preparation_uses_exact_quartiles(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/taxi_trips.parquet")
    distances = sorted(r[0] for r in raw.select("trip_distance").collect())
    q1, q2, q3 = (distances[math.ceil(p * len(distances)) - 1] for p in (0.25, 0.5, 0.75))
    row = data_prep.distance_outliers(raw, exact=True).first()
    assert (row["q1"], row["q3"]) == (q1, q3)
    bins = {r["distance_bin"]: r["cut_high"] for r in data_prep.distance_quartile_bins(raw, exact=True).collect()}
    assert (bins["Q1_short"], bins["Q2_medium"], bins["Q3_long"]) == (q1, q2, q3)
    prepared = data_prep.trip_data_prep(raw, exact=True).table
    assert prepared.where((F.col("distance_bin") == "Q1_short") != (F.col("trip_distance") < q1)).isEmpty()


def test_each_file_follows_its_own_header(spark):
    files = {
        "usual": ["# made up for this test", "time,temperature_2m (°C),precipitation (mm),wind_speed_10m (km/h)", "2031-01-01T00:00,1.5,0.2,9.0"],
        "swapped": [" Wind_Speed , PRECIPITATION,x,Temperature, TIME ", "9.0,0.2,?,1.5,2031-01-01T00:00", "9.0,0.2"],
        "renamed": ["time,celsius,mm", "2031-01-01T00:00,1.5,0.2,9.0", "time,temperature", "2031-01-01T00:00,1.5,0.2"],
        "no rain": ["temperature,time", "1.5,2031-01-01T00:00"],
        "bare": ["2031-01-01T00:00,1.5,6,", "2031-01-01T0:00,1,1,1"],
    }
    lines = [(name, i, value) for name, values in files.items() for i, value in enumerate(values, 1)] + [("usual", 9, None)]
    rows = weather_by_header(spark.createDataFrame(lines, "source_file string, line_no long, value string")).collect()
    got = sorted((r["source_file"], r["temperature"], r["precipitation"], r["wind_speed"] or "", r["weather_severity"]) for r in rows if r["precipitation"] is not None)
    assert got == [("bare", 1.5, 6.0, "", "Heavy Rain/Snow"), ("renamed", 1.5, 0.2, "", "Light Rain"), ("renamed", 1.5, 0.2, "", "Light Rain"),
                   ("swapped", 1.5, 0.2, "9.0", "Light Rain"), ("usual", 1.5, 0.2, "9.0", "Light Rain")]
    assert [(r["source_file"], r["temperature"], r["hour"]) for r in rows if r["precipitation"] is None] == [("no rain", 1.5, 0)]
