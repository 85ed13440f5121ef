"""Invariants between queries: counts add up, left joins keep every row,
the operations total is the demand total plus the trips without a tier, and
results do not depend on how the input is partitioned."""

from pyspark.sql import functions as F

from tests.compare import assert_rows_match, spark_rows
from tripscope.operators.cleaning import clean_housing, clean_trips, clean_weather
from tripscope.plans import audits, integrated, lake, wealth_weather, words
from tripscope.sources.tables import (
    CORPUS_LINES, HOUSING_LISTINGS, TAXI_TRIPS, TAXI_ZONES, WEATHER_LINES, read_table,
)


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_report_totals_agree(spark, sf_dir):
    joined = integrated.run_integrated_trips(spark, sf_dir).cache()
    n = joined.count()
    null_tier = joined.where(F.col("pickup_wealth").isNull()).count()
    demand = _total(wealth_weather.demand_by_wealth_weather(joined), "trip_count")
    ops = _total(wealth_weather.operations_by_weather(joined), "total_trips")
    assert ops == demand + null_tier == n
    summary = wealth_weather.daily_borough_summary(joined)
    for level in ("borough", "date", "all"):
        assert _total(summary.where(F.col("level") == level), "trip_count") == n
    joined.unpersist()


def test_audit_and_lake_agree_with_cleaning(spark, sf_dir):
    kept = clean_trips(read_table(spark, sf_dir, TAXI_TRIPS)).count()
    rules = {r["rule"]: r["rows"] for r in audits.run_cleaning_audit(spark, sf_dir).collect()}
    assert rules["kept"] == kept
    assert _total(lake.run_partitioned_trip_lake(spark, sf_dir), "rows") == kept


def test_word_counts_add_up_to_the_tokens(spark, sf_dir):
    lines = read_table(spark, sf_dir, CORPUS_LINES)
    tokens = words.tokenize_words(lines).count()
    assert _total(words.word_counts(lines), "count") == tokens


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    def demand(parts):
        trips = clean_trips(read_table(spark, sf_dir, TAXI_TRIPS).repartition(parts))
        weather = clean_weather(read_table(spark, sf_dir, WEATHER_LINES).repartition(parts))
        housing = clean_housing(read_table(spark, sf_dir, HOUSING_LISTINGS).repartition(parts))
        profile = integrated.area_profile(housing)
        joined = integrated.integrate_trips(trips, weather, read_table(spark, sf_dir, TAXI_ZONES),
                                            profile)
        return spark_rows(wealth_weather.fare_rate_by_wealth_weather(joined))

    assert_rows_match(demand(3), demand(17), ordered=True)
