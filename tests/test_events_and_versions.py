"""Sessions, active users, typed properties, version changes and the two-stream join, against SQL and small worked cases."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_match, check_against_sql, spark_rows
from tests.conftest import duck_for
from tripscope.operators.changes import apply_changes, version_changes
from tripscope.plans import event_reports, weather_series
from tripscope.plans.sql import query_sql
from tripscope.session import work_dir
from tripscope.streaming import weather_match

CASES = [("event_sessions", event_reports.run_event_sessions), ("weather_version_changes", weather_series.run_weather_version_changes),
         ("stream_trips_with_weather", weather_match.run_stream_trips_with_weather)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn", CASES)
def test_matches_query_sql(spark, data_root, name, fn, scale):
    folder = f"{data_root}/{scale}"
    check_against_sql(fn(spark, folder), duck_for(folder), query_sql(name))


def _events(spark, rows):
    return spark.createDataFrame(rows, "user_id long, ts string, event_type string, props string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))


def test_sessions_across_days_and_a_busy_user(spark):
    rows = [(1, f"2031-01-{d:02d} {t}", "a", None) for d, t in [(1, "10:00:00"), (1, "10:30:00"), (1, "11:00:01"), (1, "23:45:00"), (2, "00:15:00"), (2, "00:15:00"), (4, "00:00:00")]]
    quiet = event_reports.event_sessions(_events(spark, [*rows, (None, "2031-01-01 00:00:00", "a", None), (2, None, "a", None)])).orderBy("session_start").collect()
    assert [(str(r[1])[8:16], str(r[2])[8:16], r[3]) for r in quiet] == [("01 10:00", "01 10:30", 2), ("01 11:00", "01 11:00", 1), ("01 23:45", "02 00:15", 3), ("04 00:00", "04 00:00", 1)]
    # One user sends an event every minute for a week: a single session over many days.
    busy = spark.range(7 * 1440).select(F.lit(9).cast("long").alias("user_id"), F.timestamp_add("MINUTE", F.col("id"), F.lit("2031-01-01").cast("timestamp_ntz")).alias("ts"))
    assert [r["events"] for r in event_reports.event_sessions(busy).collect()] == [7 * 1440]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_weekly_users_are_within_their_error(spark, data_root, scale):
    got = {(r["event_type"], r["date"]): r["users"] for r in event_reports.run_weekly_active_users(spark, f"{data_root}/{scale}").collect()}
    exact = duck_for(f"{data_root}/{scale}").sql("""
        WITH e AS (SELECT DISTINCT event_type, CAST(ts AS DATE) AS date, user_id FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
        d AS (SELECT DISTINCT event_type, date FROM e)
        SELECT d.event_type, d.date, count(DISTINCT user_id) FROM d JOIN e ON e.event_type IS NOT DISTINCT FROM d.event_type AND e.date BETWEEN d.date - 6 AND d.date GROUP BY 1, 2""").fetchall()
    assert got.keys() == {(k, d) for k, d, _ in exact}
    assert all(abs(got[k, d] - n) <= max(1, 0.05 * n) for k, d, n in exact)


def test_properties_become_typed_columns(spark):
    # Made-up properties with conflicting, nested, repeated and clashing keys, and with broken JSON.
    props = ['{"n": 1, "x": 1.0, "s": "1", "deep": {"a": [1]}, "TS": true, "gone": null}', '{"n": 2, "x": 3, "s": 2, "s": 3, "a b": 1e3}', '{"N": 12345678901234567890}',
             '[1]', '5', "{'n': 1}", '{"n": 1} and more', None, "", "{}"]
    events = _events(spark, [(1, "2031-01-01", "a", p) for p in props])
    folder = work_dir(spark, "typed-events-test")
    got = {r["key"]: tuple(r)[1:] for r in event_reports.write_typed_events(events, folder).collect()}
    assert got == {"n": (["integer"], False, 80.0), "x": (["decimal", "integer"], False, 80.0), "s": (["integer", "string"], True, 80.0), "deep": (["object"], False, 90.0),
                   "TS": (["boolean"], False, 90.0), "gone": ([], False, 100.0), "a b": (["decimal"], False, 90.0), "N": (["integer"], False, 90.0)}
    back = spark.read.parquet(f"{folder}/events")
    assert back.count() == len(props) and {"TS_2", "N", "n_2"} <= set(back.columns) and dict(back.dtypes)["x"] == "double"
    assert [r["s"] for r in back.where("s IS NOT NULL").orderBy("s").collect()] == ["1", "2"]


def test_applying_changes_gives_the_new_version(spark, sf_dir):
    schema = "k string, v double"
    old = spark.createDataFrame([("a", 1.0)] * 3 + [("b", None), ("c", 1.0), ("d", 4.0)], schema)
    new = spark.createDataFrame([("a", 1.0)] * 2 + [("b", None), ("c", 2.0), ("e", None), ("e", None)], schema)
    changes = version_changes(old, new, ["k"])
    assert sorted(map(tuple, changes.collect()), key=str) == sorted(
        [("a", 1.0, "updated", 3, 2), ("c", 1.0, "updated", 1, 0), ("c", 2.0, "updated", 0, 1), ("d", 4.0, "deleted", 1, 0), ("e", None, "inserted", 0, 2)], key=str)
    assert apply_changes(old, changes).exceptAll(new).isEmpty() and new.exceptAll(apply_changes(old, changes)).isEmpty()
    assert version_changes(old, old, ["k"]).isEmpty()


def test_either_stream_may_come_first(spark, tiny_dir):
    folder = work_dir(spark, "weather-match-test")
    trips, lines = (spark.read.parquet(os.path.join(tiny_dir, f"{name}.parquet")) for name in ("taxi_trips", "weather_lines"))
    halves = lambda df, key: [df.where(F.pmod(F.xxhash64(*key), F.lit(2)) == i) for i in (0, 1)]
    early, late = halves(trips, trips.columns)
    first, second = halves(lines, ["source_file", "line_no"])
    found = []
    for name, part in (("trips", early), ("lines", first), ("lines", second.unionByName(first)), ("trips", late)):
        part.write.mode("append").parquet(f"{folder}/{name}")
        for other in ("trips", "lines"):  # both folders have to exist
            part.limit(0).write.mode("ignore").parquet(f"{folder}/{other}")
        weather_match.start_weather_match(spark, (f"{folder}/trips", "part-*"), (f"{folder}/lines", "part-*"), f"{folder}/matches", f"{folder}/checkpoint").awaitTermination()
        found.append(spark.read.schema(weather_match.match_readings(trips, lines).schema).parquet(f"{folder}/matches").count())
    assert found[0] == 0 < found[1] < found[2] < found[3]
    assert_rows_match(spark_rows(spark.read.parquet(f"{folder}/matches")), spark_rows(weather_match.match_readings(trips, lines)))
