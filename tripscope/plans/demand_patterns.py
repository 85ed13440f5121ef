"""When and at what price people ride, by weather: peak hours, temperature, and the premium of a rainy hour.

Demand is trips per hour of each kind of weather, since calm hours are far more frequent than
stormy ones. Trips are counted per (date, hour) slot first; only
these few thousand rows meet the weather series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.operators.cleaning import clean_housing, clean_trips, clean_weather
from tripscope.plans.integrated import area_profile, integrated_from_raw
from tripscope.plans.wealth_weather import hourly_demand_by_wealth_weather
from tripscope.session import work_dir
from tripscope.sources.sinks import sink_parquet
from tripscope.sources.tables import HOUSING_LISTINGS, TAXI_TRIPS, WEATHER_LINES, read_table

CALM = "Clear/Cloudy"
MAX_SPEED_MPH = 100.0
PASSENGERS = (1, 6)


def _speed() -> Column:
    return F.try_divide(F.col("trip_distance"), F.col("duration_min") / 60)


def _weather_slots(trips: DataFrame, weather: DataFrame, kind: str) -> DataFrame:
    """The distinct (date, hour, ``kind``) of the weather, each with sums over the trips of its slot."""
    sums = (trips.groupBy(F.col("pickup_date").alias("date"), F.col("pickup_hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("duration_min").alias("minutes"),
                 F.sum(_speed()).alias("speeds"), F.count(_speed()).alias("timed")))
    return weather.select("date", "hour", kind).distinct().join(sums, ["date", "hour"], "left")


def peak_hours_by_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips per hour, mean duration and mean speed by hour of day and severity, the busiest hour of each severity ranked 1."""
    by_hour = (_weather_slots(trips, weather, "weather_severity").groupBy("hour", "weather_severity")
               .agg(F.count(F.lit(1)).alias("weather_hours"), F.coalesce(F.sum("trips"), F.lit(0)).alias("trip_count"),
                    F.sum("minutes").alias("minutes"), F.sum("speeds").alias("speeds"), F.sum("timed").alias("timed")))
    busiest = Window.partitionBy("weather_severity").orderBy(F.desc("trips_per_hour"), "hour")
    return (by_hour.withColumn("trips_per_hour", F.col("trip_count") / F.col("weather_hours"))
            .select("hour", "weather_severity", "weather_hours", "trip_count", "trips_per_hour",
                    F.try_divide("minutes", "trip_count").alias("avg_duration_min"),
                    F.try_divide("speeds", "timed").alias("avg_speed_mph"), F.row_number().over(busiest).alias("demand_rank"))
            .orderBy("weather_severity", "demand_rank"))


def demand_by_temperature_daypart(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips per hour by temperature band (null for an unknown temperature) and time of day."""
    t, hour = F.col("temperature"), F.col("hour")
    band = F.when(t < 0, "Very Cold").when(t < 10, "Cold").when(t < 20, "Mild").when(t < 30, "Warm").when(t >= 30, "Hot")
    part = F.when(hour < 6, "Overnight").when(hour < 12, "Morning").when(hour < 18, "Afternoon").otherwise("Evening")
    return (_weather_slots(trips, weather, "temperature").groupBy(band.alias("temperature_band"), part.alias("time_of_day"))
            .agg(F.count(F.lit(1)).alias("weather_hours"), F.coalesce(F.sum("trips"), F.lit(0)).alias("trip_count"))
            .withColumn("trips_per_hour", F.col("trip_count") / F.col("weather_hours"))
            .orderBy("temperature_band", "time_of_day"))


def weather_fare_premium(joined: DataFrame, weather: DataFrame, profile: DataFrame) -> DataFrame:
    """How much more the same routes cost and how much longer they take than in calm weather, and how demand responds, by wealth tier.

    Trips are summed per route, tier and severity before the usual fares are looked up, so a busy route costs no more than a quiet one.
    """
    keys, route = ["pickup_wealth", "weather_severity"], ["PULocationID", "DOLocationID"]
    sums = (joined.where(F.col("pickup_wealth").isNotNull()).groupBy(*keys, *route)
            .agg(F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fare"), F.sum("duration_min").alias("minutes")))
    usual = (sums.where(F.col("weather_severity") == CALM).groupBy(*route)
             .agg((F.sum("fare") / F.sum("n")).alias("usual_fare"), (F.sum("minutes") / F.sum("n")).alias("usual_minutes")))
    compared = (sums.where(F.col("weather_severity") != CALM).join(usual, route).groupBy(*keys)
                .agg(F.sum("n").alias("compared_trips"), F.sum("fare").alias("fare"), F.sum(F.col("n") * F.col("usual_fare")).alias("usual_fare"),
                     F.sum("minutes").alias("minutes"), F.sum(F.col("n") * F.col("usual_minutes")).alias("usual_minutes")))

    def change(now: str, before: str) -> Column:
        percent = 100 * (F.try_divide(now, before) - 1)
        return F.when(F.abs(percent) < 1e-6, 0.0).otherwise(percent)

    demand = hourly_demand_by_wealth_weather(joined, weather, profile).select(*keys, "trips_per_hour")
    calm = demand.where(F.col("weather_severity") == CALM).select("pickup_wealth", F.col("trips_per_hour").alias("calm_per_hour"))
    return (demand.where(F.col("weather_severity") != CALM).join(calm, "pickup_wealth", "left").join(compared, keys, "left")
            .select(*keys, F.coalesce("compared_trips", F.lit(0)).alias("compared_trips"), change("fare", "usual_fare").alias("fare_premium_pct"),
                    change("minutes", "usual_minutes").alias("delay_pct"), change("trips_per_hour", "calm_per_hour").alias("demand_change_pct"))
            .withColumn("demand_elasticity", F.try_divide("demand_change_pct", "fare_premium_pct")).orderBy(*keys))


def screen_trip_outliers(trips: DataFrame, out_dir: str, max_speed: float = MAX_SPEED_MPH) -> DataFrame:
    """Write cleaned trips to ``screened``, or to ``quarantine`` with the rules they break, and report counts and means by stage."""
    low, high = PASSENGERS
    passengers = F.col("passenger_count")
    rules = {"impossible_speed": _speed() > max_speed, "invalid_passengers": (passengers < low) | (passengers > high)}
    broken = F.filter(F.array(*(F.when(test, F.lit(name)) for name, test in rules.items())), lambda r: r.isNotNull())
    judged = trips.withColumn("broken_rules", broken)
    sink_parquet(judged.where(F.size("broken_rules") == 0).drop("broken_rules"), f"{out_dir}/screened")
    sink_parquet(judged.where(F.size("broken_rules") > 0), f"{out_dir}/quarantine")
    spark = trips.sparkSession
    kept, rejected = spark.read.parquet(f"{out_dir}/screened"), spark.read.parquet(f"{out_dir}/quarantine")
    rows = (kept.withColumn("stages", F.array(F.lit("before"), F.lit("after")))
            .unionByName(rejected.withColumn("stages", F.concat(F.array(F.lit("before")), "broken_rules")).drop("broken_rules")))
    found = rows.select(F.explode("stages").alias("stage"), _speed().alias("speed"), passengers).groupBy("stage").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("speed").alias("avg_speed_mph"), F.avg("passenger_count").alias("avg_passengers"))
    stages = spark.createDataFrame([(i, s) for i, s in enumerate(("before", *rules, "after"))], "place int, stage string")
    return (stages.join(found, "stage", "left").orderBy("place")
            .select("stage", F.coalesce("trips", F.lit(0)).alias("trips"), "avg_speed_mph", "avg_passengers"))


def _trips_and_weather(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return clean_trips(read_table(spark, data_dir, TAXI_TRIPS)), clean_weather(read_table(spark, data_dir, WEATHER_LINES))


def run_peak_hours_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_hours_by_weather(*_trips_and_weather(spark, data_dir))


def run_demand_by_temperature_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_by_temperature_daypart(*_trips_and_weather(spark, data_dir))


def run_weather_fare_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = area_profile(clean_housing(read_table(spark, data_dir, HOUSING_LISTINGS)))
    return weather_fare_premium(integrated_from_raw(spark, data_dir), clean_weather(read_table(spark, data_dir, WEATHER_LINES)), profile)


def run_screen_trip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen_trip_outliers(clean_trips(read_table(spark, data_dir, TAXI_TRIPS)), work_dir(spark, "screened-trips"))
