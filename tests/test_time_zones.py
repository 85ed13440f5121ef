"""Timestamps are wall-clock (timestamp_ntz): results must not depend on the
session time zone, daylight-saving changes included."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_match, spark_rows
from tripscope.operators.cleaning import clean_trips
from tripscope.plans import integrated, weather_series
from tripscope.sources.tables import TAXI_TRIPS, read_table
from tripscope.streaming.zone_demand import zone_hour_counts


def _runs(spark, sf_dir):
    trips = clean_trips(read_table(spark, sf_dir, TAXI_TRIPS))
    return {
        "clean_trips": spark_rows(trips.select("duration_min", "pickup_date", "pickup_hour")),
        "clean_weather": spark_rows(integrated.run_clean_weather(spark, sf_dir)),
        "gap_fill": spark_rows(weather_series.run_weather_gap_fill(spark, sf_dir)),
        "zone_hours": spark_rows(zone_hour_counts(trips)),
        "months": spark_rows(trips.select(F.date_format("tpep_pickup_datetime", "yyyy-MM"))),
    }


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_results_do_not_depend_on_session_time_zone(spark, sf_dir, zone):
    utc = _runs(spark, sf_dir)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        other = _runs(spark, sf_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name in utc:
        assert_rows_match(other[name], utc[name])
