"""Batch jobs over the cleaned lake: preparing it, writing the five report
files, serving the demand report through catalog tables and SQL views,
a month-partitioned trip table, and the cluster fare-by-payment job.

Job outputs go to folders passed as arguments; the ``run_*`` entry points
place them under a fresh folder of the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions.labels import BOROUGH_RULES, UNKNOWN_BOROUGH, keyword_classify_sql
from tripscope.functions.numeric import round_half_away
from tripscope.operators.cleaning import (
    CANONICAL_WHOLE_NUMBER, clean_housing, clean_trips, clean_weather,
)
from tripscope.operators.joins import SERIES_BROADCAST_ROWS, ZONE_BROADCAST_ROWS, within_bounds
from tripscope.plans.integrated import CLEAN_TRIP_COLUMNS, area_profile, integrate_trips
from tripscope.session import checkpoint_root, work_dir
from tripscope.sources.catalog import catalog_view, create_database, external_table, sql_temp_view
from tripscope.sources.files import scan_csv_declared, scan_parquet
from tripscope.sources.sinks import sink_csv, sink_parquet
from tripscope.sources.tables import (
    HOUSING_LISTINGS, TAXI_TRIPS, TAXI_ZONES, WEATHER_LINES, read_table, table_path,
)

LAKE_TABLES = ["cleaned_trips", "cleaned_weather", "cleaned_housing", "cleaned_zones"]


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_written) for each table, taken in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows_written"))
             .select(F.lit(name).alias("table_name"), "rows_written")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def prepare_lake(spark: SparkSession, trips: DataFrame, weather_lines: DataFrame,
                 housing: DataFrame, zones: DataFrame, lake_dir: str) -> DataFrame:
    """Clean the raw inputs and write the four lake tables as Parquet,
    replacing earlier output; return their row counts as read back.

    Each table is one scan-filter-project-write job; nothing is shuffled.
    """
    outputs = {
        "cleaned_trips": clean_trips(trips),
        "cleaned_weather": clean_weather(weather_lines),
        "cleaned_housing": clean_housing(housing),
        "cleaned_zones": zones,
    }
    for name, df in outputs.items():
        sink_parquet(df, f"{lake_dir}/{name}")
    return row_counts({name: scan_parquet(spark, f"{lake_dir}/{name}") for name in outputs})


def read_lake(spark: SparkSession, lake_dir: str) -> dict[str, DataFrame]:
    return {name: scan_parquet(spark, f"{lake_dir}/{name}") for name in LAKE_TABLES}


def integrated_from_lake(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = read_lake(spark, lake_dir)
    return integrate_trips(lake["cleaned_trips"], lake["cleaned_weather"],
                           lake["cleaned_zones"], area_profile(lake["cleaned_housing"]))


# Output columns and types of the five report files.
REPORT_SCHEMAS = {
    "demand_by_wealth_weather":
        "pickup_wealth STRING, weather_severity STRING, trip_count BIGINT",
    "tips_by_wealth_weather":
        "pickup_wealth STRING, weather_severity STRING, avg_tip_percentage DOUBLE",
    "airport_trips_by_wealth_weather":
        "pickup_wealth STRING, weather_severity STRING, airport_trips BIGINT",
    "fare_rate_by_wealth_weather":
        "pickup_wealth STRING, weather_severity STRING, avg_fare_per_minute DOUBLE, "
        "avg_duration_min DOUBLE",
    "operations_by_weather":
        "weather_severity STRING, total_trips BIGINT, avg_duration_min DOUBLE, avg_speed_mph DOUBLE",
}


def report_partials(joined: DataFrame) -> DataFrame:
    """Per (pickup_wealth, weather_severity): the counts and sums from which
    all five reports follow, in one aggregation over the integrated trips."""
    fare_pos = F.col("fare_amount") > 0
    moving = F.col("duration_min") > 0
    tip = F.when(fare_pos, F.try_divide(F.col("tip_amount"), F.col("fare_amount")))
    fpm = F.when(moving, F.col("fare_amount") / F.col("duration_min"))
    dur = F.when(moving, F.col("duration_min"))
    speed = F.when(moving, F.try_divide(F.col("trip_distance"), F.col("duration_min") / 60))
    return joined.groupBy("pickup_wealth", "weather_severity").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(fare_pos).alias("n_fare"), F.sum(tip).alias("s_tip"), F.count(tip).alias("c_tip"),
        F.count_if(F.col("dropoff_zone").contains("Airport")).alias("n_airport"),
        F.count_if(moving).alias("n_moving"),
        F.sum(fpm).alias("s_fpm"), F.count(fpm).alias("c_fpm"),
        F.sum(dur).alias("s_dur"), F.count(dur).alias("c_dur"),
        F.sum(speed).alias("s_speed"), F.count(speed).alias("c_speed"))


def reports_from_partials(p: DataFrame) -> dict[str, DataFrame]:
    """The five reports, each sorted as its query states."""
    keys = ["pickup_wealth", "weather_severity"]
    tiered = p.where(F.col("pickup_wealth").isNotNull())

    def mean(s: str, c: str) -> F.Column:
        return F.try_divide(F.col(s), F.col(c))

    by_severity = (p.groupBy("weather_severity")
                   .agg(*[F.sum(c).alias(c) for c in ["n_moving", "s_dur", "c_dur", "s_speed", "c_speed"]]))
    return {
        "demand_by_wealth_weather": tiered.select(*keys, F.col("n").alias("trip_count")).orderBy(*keys),
        "tips_by_wealth_weather": tiered.where(F.col("n_fare") > 0).select(
            *keys, round_half_away(mean("s_tip", "c_tip") * 100, 2).alias("avg_tip_percentage"))
        .orderBy(*keys),
        "airport_trips_by_wealth_weather": p.where(F.col("n_airport") > 0).select(
            *keys, F.col("n_airport").alias("airport_trips"))
        .orderBy(F.col("pickup_wealth").asc_nulls_first(), "weather_severity"),
        "fare_rate_by_wealth_weather": tiered.where(F.col("n_moving") > 0).select(
            *keys, round_half_away(mean("s_fpm", "c_fpm"), 2).alias("avg_fare_per_minute"),
            round_half_away(mean("s_dur", "c_dur"), 2).alias("avg_duration_min"))
        .orderBy(*keys),
        "operations_by_weather": by_severity.where(F.col("n_moving") > 0).select(
            "weather_severity", F.col("n_moving").alias("total_trips"),
            round_half_away(mean("s_dur", "c_dur"), 2).alias("avg_duration_min"),
            round_half_away(mean("s_speed", "c_speed"), 2).alias("avg_speed_mph"))
        .orderBy("weather_severity"),
    }


def long_form(name: str, report: DataFrame) -> DataFrame:
    """Every measure cell of a report as (report, keys, measure, value)."""
    keys = [c for c in ("pickup_wealth", "weather_severity") if c in report.columns]
    measures = [c for c in report.columns if c not in keys]
    cells = report.select(*keys, *[F.col(m).cast("double").alias(m) for m in measures])
    cells = cells.unpivot(keys, measures, "measure", "value")
    if "pickup_wealth" not in keys:
        cells = cells.withColumn("pickup_wealth", F.lit(None).cast("string"))
    return cells.select(F.lit(name).alias("report"), "pickup_wealth", "weather_severity",
                        "measure", "value")


def write_wealth_weather_reports(spark: SparkSession, lake_dir: str, report_dir: str) -> DataFrame:
    """Write the five report CSV files (header, null as an empty field) from
    the cleaned lake and return every cell in long form, as read back.

    The integrated trips are aggregated once into at most a few dozen
    partial rows, checkpointed, and every report is derived from those.
    """
    checkpoint_root(spark)
    partials = report_partials(integrated_from_lake(spark, lake_dir)).checkpoint(eager=True)
    out = None
    for name, report in reports_from_partials(partials).items():
        path = f"{report_dir}/{name}"
        sink_csv(report, path, single_file=True)
        back = long_form(name, scan_csv_declared(spark, path, REPORT_SCHEMAS[name]))
        out = back if out is None else out.unionByName(back)
    return out


def external_lake_catalog(spark: SparkSession, lake_dir: str, database: str,
                          location: str) -> None:
    """Register the lake tables in ``database`` and store the borough profile
    and integrated trip views over them (repeatable)."""
    create_database(spark, database, location)
    for name in LAKE_TABLES:
        external_table(spark, f"{database}.{name}", f"{lake_dir}/{name}")
    borough = keyword_classify_sql("SUBLOCALITY", BOROUGH_RULES, UNKNOWN_BOROUGH)
    catalog_view(spark, f"{database}.housing_by_borough", f"""
        SELECT borough, mode(wealth_bracket, true) AS dominant_wealth,
               percentile_approx(PRICE, 0.5, 10000) AS median_price
        FROM (SELECT *, {borough} AS borough
              FROM {database}.cleaned_housing)
        WHERE borough <> '{UNKNOWN_BOROUGH}'
        GROUP BY borough""")
    # A view keeps its join hints, so the sizes are checked when it is stored.
    hourly, places = within_bounds((spark.table(f"{database}.cleaned_weather"), SERIES_BROADCAST_ROWS),
                                   (spark.table(f"{database}.cleaned_zones"), ZONE_BROADCAST_ROWS))
    small = ["tiers", *["hourly"] * hourly, *["origin", "target"] * places]
    catalog_view(spark, f"{database}.integrated_trips", f"""
        WITH places AS (
          SELECT TRY_CAST(LocationID AS BIGINT) AS place, Borough AS borough_name, Zone AS zone_name
          FROM {database}.cleaned_zones
          WHERE LocationID RLIKE r'{CANONICAL_WHOLE_NUMBER}'
        ), hourly AS (
          SELECT date AS pickup_date, hour AS pickup_hour, temperature, precipitation, weather_severity
          FROM {database}.cleaned_weather
        ), tiers AS (
          SELECT borough AS borough_name, dominant_wealth AS pickup_wealth FROM {database}.housing_by_borough
        )
        SELECT /*+ BROADCAST({', '.join(small)}) */
               {', '.join(f'trip.{c}' for c in CLEAN_TRIP_COLUMNS)},
               temperature, precipitation, weather_severity,
               origin.borough_name AS pickup_borough, origin.zone_name AS pickup_zone,
               target.borough_name AS dropoff_borough, target.zone_name AS dropoff_zone,
               pickup_wealth
        FROM {database}.cleaned_trips AS trip
        INNER JOIN hourly USING (pickup_date, pickup_hour)
        INNER JOIN places AS origin ON origin.place = trip.PULocationID
        INNER JOIN places AS target ON target.place = trip.DOLocationID
        LEFT JOIN tiers ON tiers.borough_name = origin.borough_name""")


def catalog_demand_report(spark: SparkSession, database: str) -> DataFrame:
    """Trips per wealth tier and severity, from the stored integrated view."""
    trips = spark.sql(f"FROM {database}.integrated_trips |> WHERE pickup_wealth IS NOT NULL "
                      "|> AGGREGATE count(*) AS trip_count GROUP BY pickup_wealth, weather_severity")
    return trips.orderBy("pickup_wealth", "weather_severity")


def write_partitioned_trips(spark: SparkSession, trips: DataFrame, path: str,
                            files_per_month: int | None = None) -> DataFrame:
    """Write cleaned trips partitioned by pick-up month (``yyyy-MM``),
    replacing only the months present; return (pickup_month, rows) for those
    months as read back.

    Reports that filter on ``pickup_month`` then read only their months.
    By default the write does not shuffle: each task writes the months it
    holds, which suits input stored in time order (about one file per task).
    For input in no time order, where every task would write a small file
    for every month, ``files_per_month`` shuffles rows to that many buckets
    per month by a hash of the whole row, so each month gets at most that
    many files and a busy month is still spread over that many tasks.  The
    hash is deterministic, so a task recomputed after an executor loss sends
    every row to the same bucket again.
    """
    monthly = trips.withColumn("pickup_month", F.date_format("tpep_pickup_datetime", "yyyy-MM"))
    if files_per_month:
        bucket = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in trips.columns]),
                        F.lit(int(files_per_month)))
        monthly = monthly.repartition("pickup_month", bucket)
    months = [r[0] for r in monthly.select("pickup_month").distinct().collect()]  # at most twelve for each year of trips
    sink_parquet(monthly, path, ["pickup_month"], replace_partitions_only=True)
    back = spark.read.schema(T.StructType(monthly.schema.fields)).parquet(path)
    return (back.where(F.col("pickup_month").isin(months)).groupBy("pickup_month")
            .agg(F.count(F.lit(1)).alias("rows")).orderBy("pickup_month"))


def fare_by_payment(trips: DataFrame) -> DataFrame:
    """Trips and mean fare per payment code, busiest first."""
    return (trips.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 round_half_away(F.avg("fare_amount"), 2).alias("avg_fare"))
            .orderBy(F.col("trips").desc(), F.col("payment_type").asc_nulls_first()))


FARE_BY_PAYMENT_SQL = """
SELECT payment_type, COUNT(*) AS trips,
       CAST(ROUND(CAST(AVG(fare_amount) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_fare
FROM trips
GROUP BY payment_type
ORDER BY trips DESC, payment_type ASC NULLS FIRST
"""


def fare_by_payment_sql(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """:func:`fare_by_payment` written in Spark SQL over a session view."""
    return sql_temp_view(spark, FARE_BY_PAYMENT_SQL, trips=trips)


def fare_by_payment_job(spark: SparkSession, trips_dir: str, out_dir: str) -> DataFrame:
    """Cluster job: read a folder of trip Parquet files, write the fare
    report as Parquet to ``out_dir`` (replacing it), return it as read back."""
    sink_parquet(fare_by_payment(scan_parquet(spark, trips_dir)), out_dir)
    return scan_parquet(spark, out_dir).orderBy(F.col("trips").desc(),
                                                F.col("payment_type").asc_nulls_first())


def read_raw_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Raw trips, weather lines, listings and zones of a data folder, in the
    argument order of :func:`prepare_lake`."""
    return tuple(read_table(spark, data_dir, n)
                 for n in (TAXI_TRIPS, WEATHER_LINES, HOUSING_LISTINGS, TAXI_ZONES))


def run_prepare_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_lake(spark, *read_raw_inputs(spark, data_dir), f"{work_dir(spark, 'lake')}/lake")


def run_wealth_weather_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "wealth-weather-reports")
    prepare_lake(spark, *read_raw_inputs(spark, data_dir), f"{base}/lake")
    return write_wealth_weather_reports(spark, f"{base}/lake", f"{base}/reports")


def run_catalog_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "catalog")
    prepare_lake(spark, *read_raw_inputs(spark, data_dir), f"{base}/lake")
    database = "tripscope_" + base.rsplit("-", 1)[-1]
    external_lake_catalog(spark, f"{base}/lake", database, f"{base}/warehouse")
    return catalog_demand_report(spark, database)


def run_partitioned_trip_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = clean_trips(read_table(spark, data_dir, TAXI_TRIPS))
    return write_partitioned_trips(spark, trips, f"{work_dir(spark, 'trip-lake')}/trips")


def run_fare_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_by_payment_job(spark, table_path(data_dir, TAXI_TRIPS),
                               f"{work_dir(spark, 'fare-by-payment')}/report")
