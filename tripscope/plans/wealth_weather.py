"""Reports over integrated trips by area wealth and weather severity.

Every average is a mean of per-trip ratios (not a ratio of sums), rounded
half away from zero to two decimals after averaging.  Each report is one
broadcast-join stage over the trips followed by a partial/final hash
aggregate into a handful of groups, so the only shuffle moves a few partial
rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.functions.labels import SEVERITY_ORDER, WEALTH_ORDER
from tripscope.functions.numeric import ratio, round_half_away
from tripscope.operators.aggregates import QUANTILE_ACCURACY
from tripscope.operators.cleaning import clean_housing, clean_weather
from tripscope.operators.ranking import order_by_position
from tripscope.plans.integrated import area_profile, integrated_from_raw, with_borough
from tripscope.sources.tables import HOUSING_LISTINGS, WEATHER_LINES, read_table

KEYS = ["pickup_wealth", "weather_severity"]
AIRPORT_TEXT = "Airport"


def _tip_ratio() -> F.Column:
    return ratio("tip_amount", "fare_amount")


def _speed_mph() -> F.Column:
    return F.try_divide(F.col("trip_distance"), F.col("duration_min") / 60)


def demand_by_wealth_weather(joined: DataFrame) -> DataFrame:
    """Trips per (pickup_wealth, weather_severity), null tier excluded."""
    return (joined.where(F.col("pickup_wealth").isNotNull())
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("trip_count"))
            .orderBy(*KEYS))


def tips_by_wealth_weather(joined: DataFrame) -> DataFrame:
    """100 x mean(tip / fare) over trips with a positive fare, all payment
    types (cash tips are recorded as zero and count), null tier excluded."""
    return (joined.where(F.col("pickup_wealth").isNotNull() & (F.col("fare_amount") > 0))
            .groupBy(*KEYS)
            .agg(round_half_away(F.avg(_tip_ratio()) * 100, 2).alias("avg_tip_percentage"))
            .orderBy(*KEYS))


def airport_trips_by_wealth_weather(joined: DataFrame) -> DataFrame:
    """Trips ending in a zone whose name contains 'Airport'; the null tier is
    kept as its own group and sorts first."""
    return (joined.where(F.col("dropoff_zone").contains(AIRPORT_TEXT))
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("airport_trips"))
            .orderBy(F.col("pickup_wealth").asc_nulls_first(), F.col("weather_severity")))


def fare_rate_by_wealth_weather(joined: DataFrame) -> DataFrame:
    """Mean fare per minute and mean duration, null tier excluded."""
    return (joined.where(F.col("pickup_wealth").isNotNull() & (F.col("duration_min") > 0))
            .groupBy(*KEYS)
            .agg(round_half_away(F.avg(F.col("fare_amount") / F.col("duration_min")), 2)
                 .alias("avg_fare_per_minute"),
                 round_half_away(F.avg("duration_min"), 2).alias("avg_duration_min"))
            .orderBy(*KEYS))


def operations_by_weather(joined: DataFrame) -> DataFrame:
    """Trip count, mean duration and mean speed (mph) per severity, over all
    tiers including trips without one."""
    return (joined.where(F.col("duration_min") > 0)
            .groupBy("weather_severity")
            .agg(F.count(F.lit(1)).alias("total_trips"),
                 round_half_away(F.avg("duration_min"), 2).alias("avg_duration_min"),
                 round_half_away(F.avg(_speed_mph()), 2).alias("avg_speed_mph"))
            .orderBy("weather_severity"))


def report_table(result: DataFrame, orders: dict[str, list[str]],
                 order_col: str = "row_order") -> DataFrame:
    """Shape a small report for presentation: drop rows with any null and
    order the label columns by meaning (``orders``), unknown labels after
    the listed ones, then by text.  ``order_col`` numbers the rows from 1.

    Meant for aggregated reports of a few rows; the numbering runs in one task.
    """
    keys = []
    for col, values in orders.items():
        keys += [order_by_position(col, values), F.col(col)]
    complete = result.dropna(how="any")
    numbered = complete.withColumn(order_col, F.row_number().over(Window.orderBy(*keys)))
    return numbered.select(order_col, *result.columns).orderBy(order_col)


def airport_report_table(joined: DataFrame) -> DataFrame:
    """The airport report with complete rows, tiers High to Low and
    severities mildest first."""
    return report_table(airport_trips_by_wealth_weather(joined),
                        {"pickup_wealth": WEALTH_ORDER, "weather_severity": SEVERITY_ORDER})


def tips_by_dropoff_wealth(joined: DataFrame, profile: DataFrame) -> DataFrame:
    """Mean tip percentage by the drop-off borough's wealth tier and
    severity, over trips with a positive fare; trips into a borough without
    a tier are excluded."""
    # The profile has one row per borough rule, so it is broadcast unchecked.
    tiers = F.broadcast(profile.select(F.col("borough").alias("dropoff_borough"),
                                       F.col("dominant_wealth").alias("dropoff_wealth")))
    return (joined.where(F.col("fare_amount") > 0)
            .join(tiers, "dropoff_borough")
            .groupBy("dropoff_wealth", "weather_severity")
            .agg(round_half_away(F.avg(_tip_ratio()) * 100, 2).alias("avg_tip_percentage"),
                 F.count(F.lit(1)).alias("n_trips"))
            .orderBy("dropoff_wealth", "weather_severity"))


def tip_spread_by_dropoff_wealth(joined: DataFrame, profile: DataFrame) -> DataFrame:
    """How much tips vary by destination wealth and weather: per
    (dropoff_wealth, weather_severity), the trip count, the mean and the
    sample standard deviation of per-trip tip percentage (trips with a
    positive fare, all payment types), both rounded to two places.
    The deviation is null for a group of one trip."""
    # One row per borough rule, so broadcast unchecked.
    tiers = profile.select(F.col("borough").alias("dropoff_borough"),
                           F.col("dominant_wealth").alias("dropoff_wealth"))
    tip_pct = _tip_ratio() * 100
    return (joined.where(F.col("fare_amount") > 0)
            .join(F.broadcast(tiers), "dropoff_borough")
            .groupBy("dropoff_wealth", "weather_severity")
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 round_half_away(F.avg(tip_pct), 2).alias("avg_tip_percentage"),
                 round_half_away(F.stddev_samp(tip_pct), 2).alias("tip_pct_stddev"))
            .orderBy("dropoff_wealth", "weather_severity"))


def dominant_listing_type(housing: DataFrame) -> DataFrame:
    """Per borough, its most frequent listing TYPE (ties to the lowest text)."""
    return (with_borough(housing).groupBy("borough")
            .agg(F.mode("TYPE", deterministic=True).alias("dominant_type")))


def airport_trips_by_property_type(joined: DataFrame, housing: DataFrame) -> DataFrame:
    """Airport-bound trips by the pick-up borough's dominant listing type and
    severity; boroughs without listings form the null group."""
    # One row per borough rule, so broadcast unchecked.
    types = F.broadcast(dominant_listing_type(housing)
                        .select(F.col("borough").alias("pickup_borough"),
                                F.col("dominant_type").alias("pickup_type")))
    return (joined.where(F.col("dropoff_zone").contains(AIRPORT_TEXT))
            .join(types, "pickup_borough", "left")
            .groupBy("pickup_type", "weather_severity")
            .agg(F.count(F.lit(1)).alias("airport_trips"))
            .orderBy(F.col("pickup_type").asc_nulls_first(), "weather_severity"))


def hourly_demand_by_wealth_weather(joined: DataFrame, weather: DataFrame,
                                    profile: DataFrame) -> DataFrame:
    """Trips per weather hour, and the variance of hourly trip counts, by
    tier and severity.

    A slot is a distinct (date, hour, severity) of the weather series.
    Every tier has a count for every slot, zero when it had no trips, but
    the zeros are never materialised: mean and variance of the other counts
    are combined with those of the zeros.
    """
    slots = (weather.select("date", "hour", "weather_severity").distinct()
             .groupBy("weather_severity").agg(F.count(F.lit(1)).alias("weather_hours")))
    tiers = (profile.where(F.col("dominant_wealth").isNotNull())
             .select(F.col("dominant_wealth").alias("pickup_wealth")).distinct())
    # Severity labels come from a fixed set, so every (tier, severity) pair
    # is the tier rows exploded over that set, kept where the severity has
    # slots.
    grid = (tiers.withColumn("weather_severity",
                             F.explode(F.array(*[F.lit(s) for s in SEVERITY_ORDER])))
            .join(F.broadcast(slots), "weather_severity"))  # one row per severity
    slot_counts = (joined.where(F.col("pickup_wealth").isNotNull())
                   .groupBy("pickup_wealth", "pickup_date", "pickup_hour", "weather_severity")
                   .agg(F.count(F.lit(1)).alias("c"))
                   .groupBy("pickup_wealth", "weather_severity")
                   .agg(F.sum("c").alias("s"), F.count("c").alias("k"), F.avg("c").alias("m"), F.var_pop("c").alias("v")))
    n = F.col("weather_hours").cast("double")
    s = F.coalesce(F.col("s"), F.lit(0)).cast("double")
    busy = F.coalesce(F.col("k"), F.lit(0)).cast("double")
    spread = F.coalesce(busy * (F.col("v") + F.col("m") * F.col("m") * (n - busy) / n), F.lit(0.0))
    # Both sides hold at most one row per (tier, severity) label pair.
    return (grid.join(F.broadcast(slot_counts), ["pickup_wealth", "weather_severity"], "left")
            .select("pickup_wealth", "weather_severity", "weather_hours",
                    F.coalesce(F.col("s"), F.lit(0)).cast("bigint").alias("trip_count"),
                    (s / n).alias("trips_per_hour"),
                    F.when(n >= 2, spread / (n - 1)).alias("hourly_variance"))
            .orderBy("pickup_wealth", "weather_severity"))


def rain_elasticity_by_wealth(joined: DataFrame, weather: DataFrame, profile: DataFrame) -> DataFrame:
    """How hourly demand responds to rain, for every wealth tier of ``profile``.

    A slot is a distinct (date, hour, precipitation) of the weather series
    with known precipitation; every tier has a trip count for every slot,
    zero when it had no trips.  Per tier: ``trips_per_mm`` is the
    least-squares slope of slot trip counts on precipitation (mm), null if it
    rained equally in all slots, and ``rain_to_clear_ratio`` the mean count of rainy slots (precipitation
    above 0) over that of dry ones.

    Precipitation is centred on its mean before it is summed over the trips, and the zeros are never materialised.
    """
    x = F.col("precipitation")
    slots = (weather.where(x.isNotNull() & F.col("date").isNotNull() & F.col("hour").isNotNull())
             .select("date", "hour", "precipitation").distinct())
    g = slots.agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("spread"),
                  F.min(x).alias("low"), F.max(x).alias("high"), F.count_if(x > 0).alias("rainy")).first()
    n, rainy = float(g["n"]), float(g["rainy"])
    counted = (joined.where(F.col("pickup_wealth").isNotNull() & x.isNotNull()).groupBy("pickup_wealth")
               .agg(F.count(F.lit(1)).alias("trips"), F.sum(x - F.lit(g["mean"])).alias("pull"),
                    F.count_if(x > 0).alias("in_rain")))
    tiers = (profile.where(F.col("dominant_wealth").isNotNull())
             .select(F.col("dominant_wealth").alias("pickup_wealth")).distinct())
    # A row per tier on both sides.
    rows = tiers.join(F.broadcast(counted), "pickup_wealth", "left").fillna(0, ["trips", "pull", "in_rain"])
    slope = F.col("pull") / F.lit(n * g["spread"]) if n and g["low"] != g["high"] else F.lit(None).cast("double")
    dry_mean = F.try_divide(F.col("trips") - F.col("in_rain"), F.lit(n - rainy))
    return (rows.select("pickup_wealth", F.lit(g["n"]).cast("bigint").alias("weather_hours"),
                        F.col("trips").alias("trip_count"),
                        F.try_divide(F.col("trips"), F.lit(n)).alias("trips_per_hour"),
                        slope.alias("trips_per_mm"),
                        F.try_divide(F.try_divide(F.col("in_rain"), F.lit(rainy)), dry_mean).alias("rain_to_clear_ratio"))
            .orderBy("pickup_wealth"))


def speed_distribution_by_weather(joined: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of speed (mph) and the
    exact trip count per severity."""
    probs = [0.1, 0.5, 0.9]
    q = F.percentile_approx(_speed_mph(), probs, QUANTILE_ACCURACY)
    return (joined.where(F.col("duration_min") > 0)
            .groupBy("weather_severity")
            .agg(F.count(F.lit(1)).alias("n_trips"), q.alias("q"))
            .select("weather_severity", "n_trips",
                    *[F.element_at("q", i + 1).alias(f"speed_p{int(p * 100):02d}")
                      for i, p in enumerate(probs)])
            .orderBy("weather_severity"))


def daily_borough_summary(joined: DataFrame) -> DataFrame:
    """Trips and mean fare per (date, pick-up borough), with per-date
    subtotals and a grand total, computed in one rollup."""
    daily = joined.groupBy("pickup_date", "pickup_borough").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fares"), F.count("fare_amount").alias("n_fares"))
    level = (F.when(F.grouping_id() == 0, "borough")
             .when(F.grouping_id() == 1, "date").otherwise("all"))
    return (daily.rollup("pickup_date", "pickup_borough")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("trip_count"),
                 round_half_away(F.try_divide(F.sum("fares"), F.sum("n_fares")), 2).alias("avg_fare"),
                 level.alias("level"))
            .select("level", "pickup_date", "pickup_borough", "trip_count", "avg_fare")
            .orderBy(F.col("pickup_date").asc_nulls_last(),
                     F.col("pickup_borough").asc_nulls_last()))


def run_demand_by_wealth_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_by_wealth_weather(integrated_from_raw(spark, data_dir))


def run_tips_by_wealth_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips_by_wealth_weather(integrated_from_raw(spark, data_dir))


def run_airport_trips_by_wealth_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_trips_by_wealth_weather(integrated_from_raw(spark, data_dir))


def run_fare_rate_by_wealth_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_rate_by_wealth_weather(integrated_from_raw(spark, data_dir))


def run_operations_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations_by_weather(integrated_from_raw(spark, data_dir))


def run_airport_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_report_table(integrated_from_raw(spark, data_dir))


def run_tips_by_dropoff_wealth(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = area_profile(clean_housing(read_table(spark, data_dir, HOUSING_LISTINGS)))
    return tips_by_dropoff_wealth(integrated_from_raw(spark, data_dir), profile)


def run_tip_spread_by_dropoff_wealth(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = area_profile(clean_housing(read_table(spark, data_dir, HOUSING_LISTINGS)))
    return tip_spread_by_dropoff_wealth(integrated_from_raw(spark, data_dir), profile)


def run_airport_trips_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    housing = clean_housing(read_table(spark, data_dir, HOUSING_LISTINGS))
    return airport_trips_by_property_type(integrated_from_raw(spark, data_dir), housing)


def run_hourly_demand_by_wealth_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    weather = clean_weather(read_table(spark, data_dir, WEATHER_LINES))
    profile = area_profile(clean_housing(read_table(spark, data_dir, HOUSING_LISTINGS)))
    return hourly_demand_by_wealth_weather(integrated_from_raw(spark, data_dir), weather, profile)


def run_rain_elasticity_by_wealth(spark: SparkSession, data_dir: str) -> DataFrame:
    weather = clean_weather(read_table(spark, data_dir, WEATHER_LINES))
    profile = area_profile(clean_housing(read_table(spark, data_dir, HOUSING_LISTINGS)))
    return rain_elasticity_by_wealth(integrated_from_raw(spark, data_dir), weather, profile)


def run_speed_distribution_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed_distribution_by_weather(integrated_from_raw(spark, data_dir))


def run_daily_borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_borough_summary(integrated_from_raw(spark, data_dir))
