"""Parsing and ratios use try_cast and try_divide, so results are the same
whether the session runs in ANSI mode (the default) or not."""

import pytest

from tests.compare import assert_rows_match, spark_rows
from tripscope.plans import data_prep, integrated, wealth_weather

QUERIES = [integrated.run_clean_housing, integrated.run_clean_weather, integrated.run_zone_lookup,
           wealth_weather.run_tips_by_wealth_weather,
           data_prep.run_fare_zscores]


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_same_results_without_ansi_mode(spark, sf_dir, fn):
    ansi = spark_rows(fn(spark, sf_dir))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        legacy = spark_rows(fn(spark, sf_dir))
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert_rows_match(legacy, ansi)
