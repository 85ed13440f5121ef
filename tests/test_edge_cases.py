"""Edge cases on small tables built here: cleaning bounds, time slots,
parsing, labelling, joins, aggregates and the generic helpers."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tripscope.functions.labels import (
    BOROUGH_RULES, PAYMENT_LABELS, code_to_label, keyword_classify, weather_severity,
    wealth_bracket,
)
from tripscope.functions.numeric import round_half_away
from tripscope.functions.parsing import parse_currency
from tripscope.functions.timeslots import date_hour_slot
from tripscope.operators.aggregates import group_mode, pivot_counts
from tripscope.operators.cleaning import (
    canonical_zone_keys, clean_trips, clean_weather, resolve_and_cast,
)
from tripscope.plans import data_prep, wealth_weather, words
from tripscope.schemas import RAW_TRIP_SCHEMA, WEATHER_FIELD_SCHEMA
from tripscope.session import work_dir
from tripscope.sources.files import scan_csv_preamble, scan_lines_with_source

T0 = dt.datetime(2031, 1, 14, 10, 0, 0)


def _trip(pickup=T0, seconds=600, pu=1, do=2, fare=10.0, dist=1.0, passengers=1, payment=1,
          tip=0.0):
    drop = None if pickup is None else pickup + dt.timedelta(seconds=seconds)
    return (1, pickup, drop, passengers, dist, 1, "N", pu, do, payment, fare, 0.0, 0.5, tip,
            0.0, 0.3, fare + tip, 0.0, 0.0)


def _trips(spark, rows):
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def test_clean_trips_duration_bounds(spark):
    rows = [_trip(seconds=s) for s in (60, 61, 10_799, 10_800)]
    kept = [round(r["duration_min"] * 60) for r in clean_trips(_trips(spark, rows)).collect()]
    assert sorted(kept) == [61, 10_799]


def test_clean_trips_required_fields(spark):
    rows = [_trip(fare=0.0), _trip(dist=0.0), _trip(pu=None), _trip(passengers=None)]
    kept = clean_trips(_trips(spark, rows)).collect()
    assert len(kept) == 1 and kept[0]["passenger_count"] is None


def test_nearest_hour_slot(spark):
    times = [dt.datetime(2031, 1, 14, 10, 29, 59), dt.datetime(2031, 1, 14, 10, 30, 0),
             dt.datetime(2031, 1, 14, 23, 29, 59), dt.datetime(2031, 1, 14, 23, 30, 0)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    date, hour = date_hour_slot("ts")
    got = [(r[0], r[1]) for r in df.select(date, hour).collect()]
    assert got == [(dt.date(2031, 1, 14), h) for h in (10, 11, 23, 24)]
    date, hour = date_hour_slot("ts", "nearest")
    assert df.select(date, hour).collect()[-1][:] == (dt.date(2031, 1, 15), 0)


def test_parsing_and_binning(spark):
    prices = spark.createDataFrame([("$1,250,000",), ("n/a",), (" 750000 ",)], "p string")
    assert [r[0] for r in prices.select(parse_currency("p")).collect()] == [1250000.0, None, 750000.0]
    rain = spark.createDataFrame([(v,) for v in (None, -1.0, 0.0, 0.1, 5.0, 5.1)], "mm double")
    assert [r[0] for r in rain.select(weather_severity("mm")).collect()] == [
        "Clear/Cloudy", "Clear/Cloudy", "Clear/Cloudy", "Light Rain", "Light Rain",
        "Heavy Rain/Snow"]
    price = spark.createDataFrame([(v,) for v in (749_999.0, 750_000.0, 1_999_999.0, 2_000_000.0)],
                                  "p double")
    assert [r[0] for r in price.select(wealth_bracket("p")).collect()] == [
        "Low", "Medium", "Medium", "High"]


def test_keyword_and_code_labels(spark):
    text = spark.createDataFrame([("Kings County",), ("Brooklyn, New York",), ("queens",),
                                  (" Queens",), (None,)], "s string")
    got = [r[0] for r in text.select(keyword_classify("s", BOROUGH_RULES, "Unknown")).collect()]
    assert got == ["Brooklyn", "Manhattan", "Unknown", "Queens", "Unknown"]
    codes = spark.createDataFrame([(1,), (5,), (0,), (None,)], "c bigint")
    got = [r[0] for r in codes.select(code_to_label("c", PAYMENT_LABELS, "other")).collect()]
    assert got == ["credit_card", "unknown", "other", "other"]


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,), (0.125,)], "v double")
    assert [r[0] for r in df.select(round_half_away("v", 2)).collect()] == [1.01, -1.01, 2.68, 0.13]


def test_word_tokens(spark):
    lines = spark.createDataFrame([("It's 2 Cafés!",), ("",), ("  ' x  ",)], "value string")
    got = sorted((r["word"], r["count"]) for r in words.word_counts(lines).collect())
    assert got == [("'", 1), ("caf", 1), ("it's", 1), ("s", 1), ("x", 1)]


def test_preamble_csv_reads_data_lines_of_every_file(spark):
    folder = work_dir(spark, "preamble")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local)
    for month, values in (("01", ["2031-01-01T00:00,1.5,0.00,3.0", "2031-01-01T01:00,,0.40,"]),
                          ("02", ["2031-02-01T00:00,-2.0,7.50,9.9"])):
        with open(os.path.join(local, f"weather_{month}.csv"), "w") as fh:
            fh.write("latitude,longitude\n40.7,-74.0\n\n"
                     "time,temperature_2m (°C),precipitation (mm),wind_speed_10m (km/h)\n")
            fh.write("\n".join(values) + "\n")
    rows = scan_csv_preamble(spark, local, WEATHER_FIELD_SCHEMA, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T")
    assert sorted(r["time"] for r in rows.collect()) == [
        "2031-01-01T00:00", "2031-01-01T01:00", "2031-02-01T00:00"]
    lines = scan_lines_with_source(spark, local)
    assert {r[0] for r in lines.select("source_file").distinct().collect()} == {
        "weather_01.csv", "weather_02.csv"}
    parsed = {r["time"]: r for r in clean_weather(lines).collect()}
    assert parsed["2031-01-01T01:00"]["temperature"] is None
    assert parsed["2031-01-01T01:00"]["wind_speed"] is None
    assert parsed["2031-02-01T00:00"]["weather_severity"] == "Heavy Rain/Snow"


def test_resolve_and_cast_falls_back_to_positions(spark):
    named = spark.createDataFrame([("t", " 1.5", "x")], "time string, `temperature_2m (°C)` string, p string")
    other = spark.createDataFrame([("t", "2.5", "0.4")], "time string, temp string, rain string")
    spec = {"temperature": ("temperature_2m (°C)", 1), "precipitation": ("precipitation (mm)", 2)}
    a = resolve_and_cast(named, spec).first()
    b = resolve_and_cast(other, spec).first()
    assert (a["temperature"], a["precipitation"]) == (1.5, None)
    assert (b["temperature"], b["precipitation"]) == (2.5, 0.4)


def test_mode_prefers_lowest_label_on_ties(spark):
    df = spark.createDataFrame([("b", "Low"), ("b", "High"), ("b", "Medium")], "k string, w string")
    assert group_mode(df, ["k"], "w", "m").first()["m"] == "High"


def test_pivot_leaves_missing_cells_null(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, 2)], "hour int, payment_type bigint")
    got = {r["hour"]: (r["credit_card"], r["cash"])
           for r in pivot_counts(df, "hour", "payment_type", [1, 2], ["credit_card", "cash"]).collect()}
    assert got == {1: (2, None), 2: (None, 1)}


def test_tip_percentage_is_a_mean_of_ratios(spark):
    rows = spark.createDataFrame(
        [("High", "Clear/Cloudy", 1.0, 1.0), ("High", "Clear/Cloudy", 0.0, 99.0)],
        "pickup_wealth string, weather_severity string, tip_amount double, fare_amount double")
    assert wealth_weather.tips_by_wealth_weather(rows).first()["avg_tip_percentage"] == 50.0


def test_outlier_fences_on_five_values(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "trip_distance double")
    row = data_prep.distance_outliers(df).first()
    assert (row["low_fence"], row["high_fence"], row["n_outliers"]) == (-1.0, 7.0, 1)


def test_airport_report_orders_by_meaning(spark):
    rows = spark.createDataFrame(
        [("Low", "Light Rain", 1), ("High", "Heavy Rain/Snow", 2), ("High", "Clear/Cloudy", 3),
         ("Zeta", "Clear/Cloudy", 4), (None, "Clear/Cloudy", 5)],
        "pickup_wealth string, weather_severity string, airport_trips bigint")
    out = wealth_weather.report_table(rows, {"pickup_wealth": ["High", "Medium", "Low"],
                                             "weather_severity": ["Clear/Cloudy", "Light Rain",
                                                                  "Heavy Rain/Snow"]})
    assert [(r[0], r[1], r[2]) for r in out.collect()] == [
        (1, "High", "Clear/Cloudy"), (2, "High", "Heavy Rain/Snow"), (3, "Low", "Light Rain"),
        (4, "Zeta", "Clear/Cloudy")]


def test_area_profile_join_keeps_unmatched_rows(spark):
    from tripscope.operators.joins import join_area_profile
    fact = spark.createDataFrame([("Queens",), ("EWR",), (None,)], "pickup_borough string")
    profile = spark.createDataFrame([("Queens", "Low")], "borough string, dominant_wealth string")
    got = sorted(join_area_profile(fact, profile, "pickup_borough", "borough",
                                   {"dominant_wealth": "pickup_wealth"}).collect(),
                 key=lambda r: (r[0] is None, r[0] or ""))
    assert [tuple(r) for r in got] == [("EWR", None), ("Queens", "Low"), (None, None)]


def test_assemble_features_keeps_order(spark):
    from tripscope.operators.ml import assemble_features
    df = spark.createDataFrame([(1.0, 2.0, 3)], "a double, b double, c int")
    assert list(assemble_features(df, ["c", "a", "b"]).first()["features"]) == [3.0, 1.0, 2.0]


def test_threshold_label_can_keep_null(spark):
    rain = spark.createDataFrame([(None,), (0.0,), (6.0,)], "mm double")
    got = [r[0] for r in rain.select(weather_severity("mm", keep_null=True)).collect()]
    assert got == [None, "Clear/Cloudy", "Heavy Rain/Snow"]


def test_keyword_rules_as_sql_agree(spark):
    from tripscope.functions.labels import keyword_classify_sql
    # Made-up texts, including quotes and a backslash.
    texts = ["Kings County", "Brooklyn, New York", "queens", " Queens", None, "O'Neil's Bronx",
             "back\\slash"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rules = BOROUGH_RULES + [("Quoted", ["O'Neil"]), ("Slashed", ["k\\s"])]
    frame = [r[0] for r in df.select(keyword_classify("s", rules, "Unknown")).collect()]
    sql = [r[0] for r in df.selectExpr(keyword_classify_sql("s", rules, "Unknown")).collect()]
    assert frame == sql
    assert frame[5] == "Bronx" and frame[6] == "Slashed"


def test_canonical_zone_keys_equal_the_text_round_trip(spark):
    texts = ["0", "-0", "+7", "07", "7 ", " 7", "-12", "12", "1e3", "", "7.0",
             "9223372036854775807", "9223372036854775808", "-9223372036854775808", None]
    zones = spark.createDataFrame([(t, "B", "Z", "S") for t in texts],
                                  "LocationID string, Borough string, Zone string, service_zone string")
    key = F.col("LocationID").try_cast("bigint")
    round_trip = zones.where(key.cast("string") == F.col("LocationID")).select(key.alias("zone_key"))
    got = sorted(r["zone_key"] for r in canonical_zone_keys(zones).where(F.col("zone_key").isNotNull())
                 .select("zone_key").collect())
    assert got == sorted(r["zone_key"] for r in round_trip.collect())


def test_sql_zone_key_of_the_stored_view_equals_the_text_round_trip(spark):
    from tripscope.operators.cleaning import CANONICAL_WHOLE_NUMBER

    texts = ["0", "-0", "+7", "07", "7 ", " 7", "-12", "12", "1e3", "", "7.0",
             "9223372036854775807", "9223372036854775808", None]
    spark.createDataFrame([(t,) for t in texts], "LocationID string").createOrReplaceTempView("zone_texts")
    view_keys = spark.sql(f"SELECT TRY_CAST(LocationID AS BIGINT) AS k FROM zone_texts "
                          f"WHERE LocationID RLIKE r'{CANONICAL_WHOLE_NUMBER}'")
    round_trip = spark.sql("SELECT TRY_CAST(LocationID AS BIGINT) AS k FROM zone_texts "
                           "WHERE CAST(TRY_CAST(LocationID AS BIGINT) AS STRING) = LocationID")
    assert (sorted(r["k"] for r in view_keys.collect() if r["k"] is not None)
            == sorted(r["k"] for r in round_trip.collect()))
