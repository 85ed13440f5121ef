"""Generic aggregates on small tables built here."""

from pyspark.sql import functions as F

from tripscope.operators.aggregates import (
    count_rows, distinct_values, group_aggregate, group_max_by, group_median, predicate_share,
    quantile_profile,
)
from tripscope.operators.ranking import sort_rows, top_rows


def test_medians_exact_and_approximate(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4)] + [("b", 9.0), ("b", None)],
                               "k string, v double")
    exact = {r[0]: r[1] for r in group_median(df, ["k"], "v", "m", exact=True).collect()}
    approx = {r[0]: r[1] for r in group_median(df, ["k"], "v", "m").collect()}
    assert exact == {"a": 2.0, "b": 9.0}
    assert approx["a"] in (2.0, 3.0) and approx["b"] == 9.0


def test_max_by_counts_and_distinct(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 5), ("b", "z", 2), ("b", None, 7)],
                               "k string, label string, t int")
    got = {r[0]: r[1] for r in group_max_by(df, ["k"], "label", "t", "latest").collect()}
    assert got == {"a": "y", "b": None}
    assert count_rows(df).first()["count"] == 4
    assert count_rows(df, F.col("t") > 1).first()["count"] == 3
    assert sorted(r[0] for r in distinct_values(df, ["k"]).collect()) == ["a", "b"]


def test_group_aggregate_rounds_after_averaging(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 1.01), ("x", 2.0)], "k string, v double")
    out = group_aggregate(df, ["k"], {"n": F.count(F.lit(1)), "avg_v": F.avg("v")}, {"avg_v": 1})
    got = {r["k"]: (r["n"], r["avg_v"]) for r in out.collect()}
    assert got == {None: (2, 1.0), "x": (1, 2.0)}


def test_share_and_empty_quantiles(spark):
    df = spark.createDataFrame([(-1.0,), (2.0,), (3.0,), (None,)], "total double")
    row = predicate_share(df, F.col("total") < 0).first()
    assert (row["n_matching"], row["n_total"], row["pct"]) == (1, 4, 25.0)
    empty = df.where(F.lit(False))
    rows = quantile_profile(empty, "total", [0.1, 0.5]).collect()
    assert [(r["probability"], r["value"]) for r in rows] == [(0.1, None), (0.5, None)]


def test_sorting_and_top_rows(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "w string, n int")
    assert [r[0] for r in sort_rows(df, [F.desc("n"), "w"]).collect()] == ["c", "a", "b", "d"]
    top = top_rows(df, [F.desc("n"), F.col("w")], 2).collect()
    assert [(r["rank"], r["w"]) for r in top] == [(1, "c"), (2, "a")]


def test_cap_to_fences(spark):
    from tripscope.operators.features import cap_to_fences
    df = spark.createDataFrame([(-5.0,), (3.0,), (100.0,), (None,)], "d double")
    assert [r[0] for r in df.select(cap_to_fences("d", -1.0, 7.0)).collect()] == [-1.0, 3.0, 7.0, None]
