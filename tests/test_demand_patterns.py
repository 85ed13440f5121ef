"""Demand by weather, and numbers that small tables decide, worked out by hand."""

from datetime import date

from pyspark.sql import functions as F

from tripscope.functions.parsing import parse_double, parse_whole_number
from tripscope.operators.cleaning import canonical_zone_keys
from tripscope.operators.ml import hash_split
from tripscope.plans import data_prep, demand_patterns, neighbourhoods, wealth_weather, words
from tripscope.session import work_dir

DAY = date(2031, 1, 1)
WEATHER = "date date, hour int, temperature double, precipitation double, weather_severity string"
TRIPS = ("PULocationID long, DOLocationID long, trip_distance double, fare_amount double, passenger_count long,"
         " duration_min double, pickup_date date, pickup_hour int, pickup_wealth string, weather_severity string, precipitation double")
CALM, WET = "Clear/Cloudy", "Light Rain"


def _trip(hour, fare=10.0, minutes=10.0, miles=2.0, people=1, wealth="Low", severity=CALM, rain=0.0, route=(1, 2)):
    return (*route, miles, fare, people, minutes, DAY, hour, wealth, severity, rain)


def _weather(spark):
    rows = [(DAY, 8, -1.0, 0.0, CALM), (DAY, 8, -1.0, 0.0, CALM), (DAY, 9, 12.0, 2.0, WET), (DAY, 10, None, 0.0, CALM)]
    return spark.createDataFrame(rows, WEATHER)


def test_peak_hours(spark):
    trips = spark.createDataFrame([_trip(8), _trip(8, minutes=20.0), _trip(9), _trip(24)], TRIPS)
    got = [tuple(r) for r in demand_patterns.peak_hours_by_weather(trips, _weather(spark)).collect()]
    assert got == [(8, CALM, 1, 2, 2.0, 15.0, 9.0, 1), (10, CALM, 1, 0, 0.0, None, None, 2), (9, WET, 1, 1, 1.0, 10.0, 12.0, 1)]


def test_temperature_bands(spark):
    trips = spark.createDataFrame([_trip(8), _trip(8), _trip(10)], TRIPS)
    got = {tuple(r) for r in demand_patterns.demand_by_temperature_daypart(trips, _weather(spark)).collect()}
    assert got == {(None, "Morning", 1, 1, 1.0), ("Mild", "Morning", 1, 0, 0.0), ("Very Cold", "Morning", 1, 2, 2.0)}


def test_fare_premium_compares_equal_routes(spark):
    rows = [_trip(8), _trip(8, fare=30.0, route=(3, 4)), _trip(9, fare=12.0, minutes=15.0, severity=WET), _trip(9, fare=99.0, severity=WET, route=(5, 6))]
    profile = spark.createDataFrame([("Queens", "Low")], "borough string, dominant_wealth string")
    got = demand_patterns.weather_fare_premium(spark.createDataFrame(rows, TRIPS), _weather(spark), profile).collect()
    assert len(got) == 1 and got[0]["compared_trips"] == 1
    assert [round(got[0][c], 6) for c in ("fare_premium_pct", "delay_pct", "demand_change_pct", "demand_elasticity")] == [20.0, 50.0, 100.0, 5.0]


def test_screened_trips_keep_every_row_once(spark):
    trips = spark.createDataFrame([_trip(8), _trip(8, people=None), _trip(8, people=0, miles=500.0), _trip(8, people=7)], TRIPS)
    out = work_dir(spark, "screen")
    got = {r["stage"]: r["trips"] for r in demand_patterns.screen_trip_outliers(trips, out).collect()}
    assert got == {"before": 4, "impossible_speed": 1, "invalid_passengers": 2, "after": 2}
    assert sorted(map(sorted, (r[0] for r in spark.read.parquet(f"{out}/quarantine").select("broken_rules").collect()))) == [
        ["impossible_speed", "invalid_passengers"], ["invalid_passengers"]]


def test_hourly_variance_of_large_counts(spark):
    # Three hours of 2, 4 and no trips: the sample variance is 4.
    weather = spark.createDataFrame([(DAY, h, 1.0, 0.0, CALM) for h in (1, 2, 3)], WEATHER)
    trips = spark.createDataFrame([_trip(1)] * 2 + [_trip(2)] * 4, TRIPS)
    profile = spark.createDataFrame([("Queens", "Low")], "borough string, dominant_wealth string")
    row = wealth_weather.hourly_demand_by_wealth_weather(trips, weather, profile).first()
    assert (row["weather_hours"], row["trip_count"], row["trips_per_hour"], round(row["hourly_variance"], 9)) == (3, 6, 2.0, 4.0)


def test_rain_slope_needs_different_rain(spark):
    profile = spark.createDataFrame([("Queens", "Low"), ("Bronx", "High")], "borough string, dominant_wealth string")
    trips = spark.createDataFrame([_trip(1, rain=0.1), _trip(2, rain=0.1)], TRIPS)
    equal = spark.createDataFrame([(DAY, h, 1.0, 0.1, WET) for h in (1, 2, 3)], WEATHER)
    got = {r["pickup_wealth"]: r for r in wealth_weather.rain_elasticity_by_wealth(trips, equal, profile).collect()}
    assert set(got) == {"Low", "High"} and got["Low"]["trips_per_mm"] is None and got["High"]["trip_count"] == 0
    # Counts of 1, 3 and 5 at 0, 1 and 2 mm: two more trips per millimetre.
    rising = spark.createDataFrame([(DAY, h, 1.0, float(h), WET) for h in (0, 1, 2)], WEATHER)
    trips = spark.createDataFrame([_trip(h, rain=float(h)) for h in (0, 1, 2) for _ in range(2 * h + 1)], TRIPS)
    got = {r["pickup_wealth"]: r for r in wealth_weather.rain_elasticity_by_wealth(trips, rising, profile).collect()}
    assert round(got["Low"]["trips_per_mm"], 9) == 2.0 and got["Low"]["rain_to_clear_ratio"] == 4.0


def test_only_decimal_text_is_a_number(spark):
    texts = ["1.5", " -2 ", "1e3", ".5", "NaN", "Infinity", "1d", "0x1p3", "", None, "7\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_double("t")).collect()] == [1.5, -2.0, 1000.0, 0.5] + [None] * 7
    assert [r[0] for r in df.select(parse_whole_number("t")).collect()] == [None, -2] + [None] * 9


def test_zone_key_with_a_line_break_matches_nothing(spark):
    zones = spark.createDataFrame([("7",), ("7\n",), ("007",)], "LocationID string")
    assert [r["zone_key"] for r in canonical_zone_keys(zones).collect()] == [7]


def test_split_shares_out_repeated_rows(spark):
    rows = spark.createDataFrame([(i % 4, None if i % 4 == 3 else 1.0) for i in range(1000)], "a int, b double")
    split = hash_split(rows, [0.8, 0.2], 42)
    again = hash_split(rows.repartition(7), [0.8, 0.2], 42)
    assert abs(split.where("split = 'train'").count() / 1000 - 0.8) < 0.02
    assert split.exceptAll(again).isEmpty() and split.drop("split").exceptAll(rows).isEmpty() and split.count() == 1000


def test_data_preparation_writes_its_reports(spark, sf_dir):
    from tripscope.sources.tables import TAXI_TRIPS, read_table
    raw, out = read_table(spark, sf_dir, TAXI_TRIPS), work_dir(spark, "prep")
    trips = data_prep.write_trip_data_prep(data_prep.trip_data_prep(raw), out)
    n = raw.count()
    assert trips.count() == n and spark.read.parquet(f"{out}/bin_counts").agg(F.sum("count")).first()[0] == n
    assert spark.read.parquet(f"{out}/fences").first()["n_outliers"] == trips.where("is_distance_outlier").count()
    assert spark.read.parquet(f"{out}/fare_stats").count() == spark.read.parquet(f"{out}/null_counts").limit(1).count() == 1


def test_stopwords_are_left_out(spark):
    lines = spark.createDataFrame([("The cat and the hat",), ("a cat",)], "value string")
    got = [tuple(r) for r in words.top_words(words.word_counts(lines), 20, ["the", "and", "a"]).collect()]
    assert got == [(1, "cat", 2), (2, "hat", 1)]


def test_neighbourhoods_by_hand(spark):
    placed = spark.createDataFrame(
        [(1, "Low", "Condo", 5.0, "1000"), (1, "High", "House", 9.0, "n/a"), (1, "High", "Condo", 7.0, "3000"), (2, "Low", "House", 1.0, "800"),
         (3, "Low", "House", 1.0, None), (None, "Low", "House", 1.0, "9999")],
        "zone_id long, wealth_bracket string, TYPE string, PRICE double, PROPERTYSQFT string")
    profile = neighbourhoods.neighbourhood_profile(placed)
    assert [tuple(r) for r in profile.collect()] == [
        (1, 3, "High", "Condo", 7.0, 2000.0, "Large"), (2, 1, "Low", "House", 1.0, 800.0, "Small"), (3, 1, "Low", "House", 1.0, None, None)]
    trips = spark.createDataFrame([_trip(8), _trip(8), _trip(9), _trip(9, route=(2, 2)), _trip(9, route=(77, 2))], TRIPS)
    out = work_dir(spark, "resilience")
    got = {(r["zone_id"], r["weather_severity"]): (r["weather_hours"], r["trip_count"], r["demand_change_pct"])
           for r in neighbourhoods.write_weather_resilience(trips, _weather(spark), placed, out).collect()}
    assert got == {(1, CALM): (2, 2, 0.0), (1, WET): (1, 1, 0.0), (2, CALM): (2, 0, None), (2, WET): (1, 1, None),
                   (3, CALM): (2, 0, None), (3, WET): (1, 0, None)}
    assert spark.read.csv(f"{out}/report", header=True).count() == 6
    joined = trips.withColumn("dropoff_zone", F.when(F.col("pickup_hour") == 9, "X Airport").otherwise("Y"))
    rows = [tuple(r) for r in neighbourhoods.airport_travel_by_neighbourhood(joined, profile).collect()]
    assert sorted(r[3:] for r in rows) == [(1, 1, 100.0), (1, 1, 100.0), (3, 1, 100 / 3)]
