"""What preparation changes: missing values and exact quartiles of trips and hourly weather, before and after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators.cleaning import clean_trips, clean_weather
from tripscope.operators.features import impute_constant
from tripscope.operators.quantiles import column_quantiles, exact_quantiles
from tripscope.plans.weather_series import observed_hours, weather_gap_fill
from tripscope.session import work_dir
from tripscope.sources.sinks import sink_parquet
from tripscope.sources.tables import TAXI_TRIPS, WEATHER_LINES, read_table

MEASURES = {"trips": ["passenger_count", "trip_distance", "fare_amount", "RatecodeID"], "weather": ["temperature", "precipitation"]}
KEYS = ["dataset", "measure", "stage"]
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def measure_profile(stages: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Rows, missing values, extremes and exact quartiles of each measure of every (dataset, stage).

    A dataset without rows still has a row for each measure; without values its extremes and quartiles are null.
    """
    spark = next(iter(stages.values())).sparkSession
    cells = None
    for (dataset, stage), df in stages.items():
        each = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES[dataset]))
        part = df.select(F.lit(dataset).alias("dataset"), F.lit(stage).alias("stage"), F.inline(each))
        cells = part if cells is None else cells.unionByName(part)
    expected = spark.createDataFrame([(d, m, s) for d, s in stages for m in MEASURES[d]], "dataset string, measure string, stage string")
    counts = cells.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("value").isNull()).alias("gone"),
                                      F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    quartiles = exact_quantiles(cells, "value", list(QUARTILES.values()), KEYS, few_groups=True).groupBy(*KEYS).agg(
        *(F.max(F.when(F.col("probability") == p, F.col("value"))).alias(name) for name, p in QUARTILES.items()))
    rows, missing = (F.coalesce(c, F.lit(0).cast("long")) for c in ("n", "gone"))
    return (expected.join(counts, KEYS, "left").join(quartiles, KEYS, "left")
            .select(*KEYS, rows.alias("rows"), missing.alias("missing"), F.try_divide(missing * 100.0, rows).alias("missing_pct"),
                    "min_value", *QUARTILES, "max_value").orderBy(*KEYS))


def preparation_report(trips: DataFrame, weather_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the prepared trips and hours to ``trips`` and ``weather`` under ``out_dir``, and compare them with the raw ones.

    Prepared trips are cleaned, and a missing passenger count is the exact median of all raw trips. Prepared
    weather has every hour, with short temperature gaps filled; before that, the same hours have only their own values.
    """
    spark = trips.sparkSession
    median = column_quantiles(trips, "passenger_count", [0.5], exact=True)[0]
    weather = clean_weather(weather_lines, keep_source=True)
    sink_parquet(impute_constant(clean_trips(trips), "passenger_count", median), f"{out_dir}/trips")
    sink_parquet(weather_gap_fill(weather), f"{out_dir}/weather")
    hours = spark.read.parquet(f"{out_dir}/weather")
    own = hours.select("parsed_time").join(observed_hours(weather), "parsed_time", "left")
    return measure_profile({("trips", "before"): trips, ("trips", "after"): spark.read.parquet(f"{out_dir}/trips"),
                            ("weather", "before"): own, ("weather", "after"): hours})


def run_preparation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation_report(read_table(spark, data_dir, TAXI_TRIPS), read_table(spark, data_dir, WEATHER_LINES), work_dir(spark, "preparation"))
