"""Statistical preparation of raw trips: exact steps against their SQL statements,
approximate quantiles against their rank bound, and edge cases on small
tables built here."""

import math

import pytest
from pyspark.sql import functions as F

from tests.compare import check_against_sql
from tripscope.operators.features import quantile_bin
from tripscope.plans import data_prep
from tripscope.plans.sql import query_sql
from tripscope.schemas import RAW_TRIP_COLUMNS
from tripscope.sources.tables import TAXI_TRIPS, read_table

CASES = [
    ("null_counts", data_prep.run_null_counts),
    ("payment_one_hot", data_prep.run_payment_one_hot),
    ("fare_zscores", data_prep.run_fare_zscores),
]


@pytest.mark.parametrize("name,fn", CASES, ids=[c[0] for c in CASES])
def test_matches_query_sql(spark, sf_dir, duck, name, fn):
    check_against_sql(fn(spark, sf_dir), duck, query_sql(name))


def _within_rank_bound(values, v, p):
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_imputation_fills_with_a_median(spark, sf_dir, duck):
    out = data_prep.run_impute_passengers(spark, sf_dir)
    assert out.columns == RAW_TRIP_COLUMNS
    raw_nulls = duck.sql("SELECT count(*) FROM taxi_trips WHERE passenger_count IS NULL").fetchall()[0][0]
    assert raw_nulls > 0
    assert out.where(F.col("passenger_count").isNull()).count() == 0
    assert out.count() == duck.sql("SELECT count(*) FROM taxi_trips").fetchall()[0][0]
    values = sorted(v for (v,) in duck.sql(
        "SELECT passenger_count FROM taxi_trips WHERE passenger_count IS NOT NULL").fetchall())
    filled = {r[0] for r in out.groupBy("passenger_count").count().collect()}
    assert any(_within_rank_bound(values, v, 0.5) for v in filled)


def test_distance_outliers_are_exact_given_fences(spark, sf_dir, duck):
    row = data_prep.run_distance_outliers(spark, sf_dir).first()
    values = sorted(v for (v,) in duck.sql(
        "SELECT trip_distance FROM taxi_trips WHERE trip_distance IS NOT NULL").fetchall())
    assert _within_rank_bound(values, row["q1"], 0.25)
    assert _within_rank_bound(values, row["q3"], 0.75)
    iqr = row["q3"] - row["q1"]
    assert math.isclose(row["low_fence"], row["q1"] - 1.5 * iqr)
    assert math.isclose(row["high_fence"], row["q3"] + 1.5 * iqr)
    n, outside = duck.sql(
        f"SELECT count(*), count(*) FILTER (WHERE trip_distance < {row['low_fence']!r} "
        f"OR trip_distance > {row['high_fence']!r}) FROM taxi_trips").fetchall()[0]
    assert row["n_outliers"] == outside
    assert math.isclose(row["pct_outliers"], 100.0 * outside / n)


def test_quartile_bins_add_up(spark, sf_dir, duck):
    rows = data_prep.run_distance_quartile_bins(spark, sf_dir).collect()
    n = duck.sql("SELECT count(*) FROM taxi_trips").fetchall()[0][0]
    assert sum(r["count"] for r in rows) == n
    by_bin = {r["distance_bin"]: r for r in rows}
    assert by_bin["Q1_short"]["cut_low"] is None and by_bin["Q4_very_long"]["cut_high"] is None
    assert by_bin["Q1_short"]["cut_high"] == by_bin["Q2_medium"]["cut_low"]
    lo, hi = by_bin["Q2_medium"]["cut_low"], by_bin["Q2_medium"]["cut_high"]
    exact = duck.sql(f"SELECT count(*) FROM taxi_trips WHERE trip_distance >= {lo!r} "
                     f"AND trip_distance < {hi!r}").fetchall()[0][0]
    assert by_bin["Q2_medium"]["count"] == exact


def test_trip_data_prep_keeps_every_row(spark, sf_dir, duck):
    prep = data_prep.trip_data_prep(read_table(spark, sf_dir, TAXI_TRIPS))
    n = duck.sql("SELECT count(*) FROM taxi_trips").fetchall()[0][0]
    assert prep.table.count() == n
    assert prep.table.where(F.col("passenger_count").isNull()).count() == 0
    assert sum(r["count"] for r in prep.bin_counts.collect()) == n
    reports = prep.reports()
    assert reports["null_counts"][0]["passenger_count"] > 0
    assert reports["fences"][0]["n_outliers"] >= 0
    assert reports["fare_stats"][0]["sd"] > 0
    assert sum(r["count"] for r in reports["bin_counts"]) == n


def test_edge_cases_on_small_tables(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,)], "d double")
    low, high = -1.0, 7.0  # fences of 1, 2, 3, 4, 100 with exact quartiles 2 and 4
    flags = [r[0] for r in df.select(
        ((F.col("d") < low) | (F.col("d") > high)).alias("o")).collect()]
    assert flags == [False, False, False, False, True]
    fares = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "fare_amount double")
    assert [r[1] for r in data_prep.fare_zscores(fares).collect()] == [-1.0, 0.0, 1.0]
    flat = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "fare_amount double")
    assert [r[1] for r in data_prep.fare_zscores(flat).collect()] == [None, None, None]
    bins = spark.createDataFrame([(2.0,), (None,)], "trip_distance double")
    got = [r[0] for r in bins.select(quantile_bin("trip_distance", [2.0, 3.0, 4.0])).collect()]
    assert got == ["Q2_medium", "Q4_very_long"]
    codes = spark.createDataFrame([(1,), (0,), (None,)], "payment_type bigint")
    rows = [tuple(r)[1:] for r in data_prep.payment_one_hot(codes).collect()]
    assert rows == [(0,) * 5, (0,) * 5, (None,) * 5]
