"""Audits, the weather series and the extra wealth-and-weather reports,
checked against their SQL statements on the sf0.01 tables, plus approximate
percentiles against their rank bound."""

import pytest

from tests.compare import check_against_sql
from tripscope.plans import audits, integrated, wealth_weather, weather_series
from tripscope.plans.sql import query_sql

CASES = [
    ("cleaning_audit", audits.run_cleaning_audit),
    ("dimension_key_check", audits.run_dimension_key_check),
    ("weather_gap_fill", weather_series.run_weather_gap_fill),
    ("upsert_weather_hours", weather_series.run_upsert_weather_hours),
    ("airport_report_table", wealth_weather.run_airport_report_table),
    ("tips_by_dropoff_wealth", wealth_weather.run_tips_by_dropoff_wealth),
    ("airport_trips_by_property_type", wealth_weather.run_airport_trips_by_property_type),
    ("hourly_demand_by_wealth_weather", wealth_weather.run_hourly_demand_by_wealth_weather),
    ("daily_borough_summary", wealth_weather.run_daily_borough_summary),
    ("rain_elasticity_by_wealth", wealth_weather.run_rain_elasticity_by_wealth),
    ("tip_spread_by_dropoff_wealth", wealth_weather.run_tip_spread_by_dropoff_wealth),
]


@pytest.mark.parametrize("name,fn", CASES, ids=[c[0] for c in CASES])
def test_matches_query_sql(spark, sf_dir, duck, name, fn):
    check_against_sql(fn(spark, sf_dir), duck, query_sql(name), rel=1e-7)


def test_speed_percentiles_meet_rank_bound(spark, sf_dir, duck):
    rows = wealth_weather.run_speed_distribution_by_weather(spark, sf_dir).collect()
    speeds = duck.sql(
        f"WITH i AS ({query_sql('integrated_trips')}) "
        "SELECT weather_severity, list(trip_distance / (duration_min / 60) ORDER BY "
        "trip_distance / (duration_min / 60)) FROM i WHERE duration_min > 0 GROUP BY 1").fetchall()
    by_severity = dict(speeds)
    assert {r["weather_severity"] for r in rows} == set(by_severity)
    for r in rows:
        values = by_severity[r["weather_severity"]]
        n = len(values)
        assert r["n_trips"] == n
        for p, col in [(0.1, "speed_p10"), (0.5, "speed_p50"), (0.9, "speed_p90")]:
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - r[col]) <= 1e-9]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_area_profile_median_meets_rank_bound(spark, sf_dir, duck):
    rows = integrated.run_area_profile(spark, sf_dir).collect()
    prices = dict(duck.sql(
        f"WITH b AS ({query_sql('listing_boroughs')}) "
        "SELECT borough, list(PRICE ORDER BY PRICE) FROM b GROUP BY 1").fetchall())
    dominant = dict(duck.sql(query_sql("dominant_wealth_by_borough")).fetchall())
    assert {r["borough"] for r in rows} == set(prices)
    for r in rows:
        assert r["dominant_wealth"] == dominant[r["borough"]]
        values = prices[r["borough"]]
        n = len(values)
        ranks = [i + 1 for i, x in enumerate(values) if x == r["median_price"]]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.0001 * n + 1
