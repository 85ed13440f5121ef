"""Statistical preparation of raw trips, step by step and all together.

``trip_data_prep`` fits every statistic it needs (median passengers,
distance quartiles, fare mean and deviation) in a single aggregation pass
over the raw trips, then applies them in one projection.  The reports a
data team reads before modelling (null counts, outlier fences, fare
statistics, bin sizes) come with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators.features import (
    PAYMENT_FLAGS, QUARTILE_BIN_LABELS, approx_quantiles, fit_statistics, iqr_fences,
    impute_constant, null_counts, one_hot, outside_fences, quantile_bin, zscore,
)
from tripscope.operators.quantiles import column_quantiles
from tripscope.schemas import RAW_TRIP_COLUMNS
from tripscope.session import work_dir
from tripscope.sources.sinks import sink_parquet
from tripscope.sources.tables import TAXI_TRIPS, read_table

REPORTS = ("null_counts", "fences", "fare_stats", "bin_counts")
NULL_COUNT_COLUMNS = ["passenger_count", "trip_distance", "fare_amount", "RatecodeID"]


def _trip_stats(raw: DataFrame, exact: bool = False) -> dict:
    wanted = {"fare_mean": F.avg("fare_amount"), "fare_sd": F.stddev_samp("fare_amount"),
              "nulls": F.array(*(F.count_if(F.col(c).isNull()) for c in NULL_COUNT_COLUMNS))}
    if not exact:
        wanted |= {"median_passengers": approx_quantiles("passenger_count", [0.5]),
                   "distance_q": approx_quantiles("trip_distance", [0.25, 0.5, 0.75])}
    stats = fit_statistics(raw, wanted)
    if exact:
        stats |= {"median_passengers": column_quantiles(raw, "passenger_count", [0.5], exact),
                  "distance_q": column_quantiles(raw, "trip_distance", [0.25, 0.5, 0.75], exact)}
    median = stats["median_passengers"][0] if stats["median_passengers"] else None
    q = stats["distance_q"] or [None, None, None]
    return {"median_passengers": median, "p25": q[0], "p50": q[1], "p75": q[2],
            "fare_mean": stats["fare_mean"], "fare_sd": stats["fare_sd"], "nulls": stats["nulls"]}


def impute_passengers(raw: DataFrame, exact: bool = False) -> DataFrame:
    """Null passenger counts become the median passenger count, an approximate one unless ``exact``."""
    return impute_constant(raw, "passenger_count", column_quantiles(raw, "passenger_count", [0.5], exact)[0])


def distance_outliers(raw: DataFrame, k: float = 1.5, exact: bool = False) -> DataFrame:
    """IQR fences of trip distance, and the number and share of trips outside."""
    q1, q3 = column_quantiles(raw, "trip_distance", [0.25, 0.75], exact)
    low, high = iqr_fences(q1, q3, k)
    flagged = raw.select(outside_fences("trip_distance", low, high).alias("is_outlier"))
    return (flagged.agg(F.count_if("is_outlier").alias("n_outliers"),
                        F.count(F.lit(1)).alias("n"))
            .select(F.lit(q1).cast("double").alias("q1"), F.lit(q3).cast("double").alias("q3"),
                    F.lit(low).cast("double").alias("low_fence"),
                    F.lit(high).cast("double").alias("high_fence"),
                    "n_outliers",
                    F.try_divide(F.col("n_outliers") * 100.0, F.col("n")).alias("pct_outliers")))


def fare_zscores(raw: DataFrame) -> DataFrame:
    """Fares standardised with the mean and sample deviation of all fares."""
    stats = fit_statistics(raw, {"mean": F.avg("fare_amount"), "sd": F.stddev_samp("fare_amount")})
    return raw.select("fare_amount", zscore("fare_amount", stats["mean"], stats["sd"]).alias("fare_z"))


def distance_quartile_bins(raw: DataFrame, exact: bool = False) -> DataFrame:
    """Trips per equal-frequency distance bin, with each bin's bounds."""
    cuts = column_quantiles(raw, "trip_distance", [0.25, 0.5, 0.75], exact)
    bounds = [None, *cuts, None]
    labelled = raw.select(quantile_bin("trip_distance", cuts).alias("distance_bin"))
    counts = labelled.groupBy("distance_bin").agg(F.count(F.lit(1)).alias("count"))
    cut_low = F.create_map(*[x for label, lo in zip(QUARTILE_BIN_LABELS, bounds[:-1])
                             for x in (F.lit(label), F.lit(lo).cast("double"))])
    cut_high = F.create_map(*[x for label, hi in zip(QUARTILE_BIN_LABELS, bounds[1:])
                              for x in (F.lit(label), F.lit(hi).cast("double"))])
    return (counts.select("distance_bin", cut_low[F.col("distance_bin")].alias("cut_low"),
                          cut_high[F.col("distance_bin")].alias("cut_high"), "count")
            .orderBy("distance_bin"))


def payment_one_hot(raw: DataFrame) -> DataFrame:
    return one_hot(raw.select("payment_type"), "payment_type")


@dataclass
class TripPrep:
    """Prepared trips and the statistics behind them."""

    table: DataFrame
    null_counts: DataFrame
    fences: DataFrame
    fare_stats: DataFrame
    bin_counts: DataFrame
    limits: tuple[float | None, float | None]

    def reports(self) -> dict[str, list[dict]]:
        """The four small reports as rows: null counts before imputation,
        outlier fences with the count and share outside, fare mean and
        deviation, and rows per distance bin."""
        return {name: [r.asDict() for r in getattr(self, name).collect()] for name in REPORTS}


def trip_data_prep(raw: DataFrame, exact: bool = False) -> TripPrep:
    """Impute passengers, flag distance outliers, standardise fares, bin
    distances and one-hot payment codes, in that order; every row is kept.
    The median and the quartiles are approximate unless ``exact``."""
    s = _trip_stats(raw, exact)
    low, high = iqr_fences(s["p25"], s["p75"])
    table = (impute_constant(raw, "passenger_count", s["median_passengers"])
             .withColumns({
                 "is_distance_outlier": outside_fences("trip_distance", low, high),
                 "fare_z": zscore("fare_amount", s["fare_mean"], s["fare_sd"]),
                 "distance_bin": quantile_bin("trip_distance", [s["p25"], s["p50"], s["p75"]]),
             })
             .transform(lambda df: one_hot(df, "payment_type"))
             .select(*RAW_TRIP_COLUMNS, "is_distance_outlier", "fare_z", "distance_bin",
                     *PAYMENT_FLAGS.values()))
    spark = table.sparkSession
    nulls = spark.createDataFrame([tuple(s["nulls"])], ", ".join(f"{c} bigint" for c in NULL_COUNT_COLUMNS))
    fare_stats = spark.createDataFrame([(s["fare_mean"], s["fare_sd"])], "mean double, sd double")
    return TripPrep(table, nulls, _outlier_share(table, low, high), fare_stats, _bin_counts(table), (low, high))


def _outlier_share(table: DataFrame, low: float | None, high: float | None) -> DataFrame:
    return (table.agg(F.count_if("is_distance_outlier").alias("n_outliers"), F.count(F.lit(1)).alias("n"))
            .select(F.lit(low).cast("double").alias("low_fence"), F.lit(high).cast("double").alias("high_fence"), "n_outliers",
                    F.try_divide(F.col("n_outliers") * 100.0, F.col("n")).alias("pct_outliers")))


def _bin_counts(table: DataFrame) -> DataFrame:
    return table.groupBy("distance_bin").agg(F.count(F.lit(1)).alias("count")).orderBy("distance_bin")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TAXI_TRIPS)


def run_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts(_raw(spark, data_dir), NULL_COUNT_COLUMNS)


def run_impute_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_passengers(_raw(spark, data_dir))


def run_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distance_outliers(_raw(spark, data_dir))


def run_fare_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_zscores(_raw(spark, data_dir))


def run_distance_quartile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return distance_quartile_bins(_raw(spark, data_dir))


def run_payment_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_one_hot(_raw(spark, data_dir))


def write_trip_data_prep(prep: TripPrep, out_dir: str) -> DataFrame:
    """Write the prepared trips to ``trips`` and each of the four reports to a table of its own beside it.

    The reports read the written table, so the raw trips are read once for the statistics and once to prepare them.
    """
    sink_parquet(prep.table, f"{out_dir}/trips")
    trips = prep.table.sparkSession.read.parquet(f"{out_dir}/trips")
    reports = (prep.null_counts, _outlier_share(trips, *prep.limits), prep.fare_stats, _bin_counts(trips))
    for name, report in zip(REPORTS, reports, strict=True):
        sink_parquet(report.coalesce(1), f"{out_dir}/{name}")
    return trips


def run_trip_data_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_trip_data_prep(trip_data_prep(_raw(spark, data_dir)), work_dir(spark, "trip-data-prep"))
