"""Cleaning of the raw inputs: trips, weather lines, listings and zones.

None of these shuffles: each is a scan, a filter and a projection, so the
filters on stored columns reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.labels import weather_severity, wealth_bracket
from tripscope.functions.parsing import parse_currency, parse_double, parse_whole_number
from tripscope.functions.timeslots import date_hour_slot, duration_minutes, parse_timestamp_ntz

# Trips outside these bounds (minutes, exclusive) are dropped as implausible.
MIN_TRIP_MINUTES = 1.0
MAX_TRIP_MINUTES = 180.0

# A weather data line starts with an ISO minute time and a comma; metadata,
# empty and header lines do not.
WEATHER_DATA_LINE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2},"
WEATHER_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"
WEATHER_FIELDS = ("time", "temperature", "precipitation", "wind_speed")


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop a row if any listed column is null (NaN is kept)."""
    cond = None
    for c in cols:
        test = F.col(c).isNotNull()
        cond = test if cond is None else cond & test
    return df if cond is None else df.where(cond)


def trip_validity(min_minutes: float = MIN_TRIP_MINUTES,
                  max_minutes: float = MAX_TRIP_MINUTES) -> Column:
    """True for a usable raw trip: both times and zones present, positive
    fare and distance, and a duration strictly between the bounds."""
    minutes = duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return (F.col("tpep_pickup_datetime").isNotNull()
            & F.col("tpep_dropoff_datetime").isNotNull()
            & F.col("PULocationID").isNotNull()
            & F.col("DOLocationID").isNotNull()
            & (F.col("fare_amount") > 0)
            & (F.col("trip_distance") > 0)
            & (minutes > F.lit(min_minutes))
            & (minutes < F.lit(max_minutes)))


def clean_trips(raw: DataFrame, slot_mode: str = "nearest_same_day",
                min_minutes: float = MIN_TRIP_MINUTES,
                max_minutes: float = MAX_TRIP_MINUTES) -> DataFrame:
    """Keep usable trips and add ``duration_min``, ``pickup_date`` and
    ``pickup_hour``, the slot used to match hourly weather.

    Raw columns pass unchanged and repeated rows stay repeated.  With the
    default slot mode a pick-up from 23:30 gets hour 24 of its own date.
    """
    date, hour = date_hour_slot("tpep_pickup_datetime", slot_mode)
    return (raw.where(trip_validity(min_minutes, max_minutes))
            .withColumns({
                "duration_min": duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime"),
                "pickup_date": date,
                "pickup_hour": hour,
            }))


def clean_weather(lines: DataFrame, keep_source: bool = False) -> DataFrame:
    """Parse downloaded hourly weather CSV lines into typed hours.

    Only data lines are kept; one row per data line, so an hour repeated
    across files stays repeated.  Temperature and precipitation are doubles
    (empty or non-numeric text gives null); wind speed stays text.  With
    ``keep_source`` the ``source_file`` and ``line_no`` of each line are kept
    too, for merging and auditing.
    """
    return _typed_hours(lines.where(F.col("value").rlike(WEATHER_DATA_LINE)),
                        dict(zip(WEATHER_FIELDS, map(F.lit, (1, 2, 3, 4)))),
                        ["source_file", "line_no"] if keep_source else [])


def _typed_hours(lines: DataFrame, positions: dict[str, Column], extra: Sequence[str]) -> DataFrame:
    """Type the fields of weather lines, each taken from its 1-based position (null: the line has no such field)."""
    fields = F.split(F.col("value"), ",", -1)
    time, temperature, precipitation, wind = (F.try_element_at(fields, positions[name]) for name in WEATHER_FIELDS)
    date, hour = date_hour_slot("parsed_time")
    return (lines.select(*extra, time.alias("time"), parse_double(temperature).alias("temperature"),
                         parse_double(precipitation).alias("precipitation"),
                         F.when(wind != "", wind).alias("wind_speed"), parse_timestamp_ntz(time).alias("parsed_time"))
            .withColumn("weather_severity", weather_severity("precipitation"))
            .withColumns({"date": date, "hour": hour})
            .select(*extra, "time", "temperature", "precipitation", "wind_speed",
                    "weather_severity", "parsed_time", "date", "hour"))


def weather_by_header(lines: DataFrame) -> DataFrame:
    """Parse weather downloads whose columns differ in order or name.

    The first line of a file with a field named ``time`` is its header. It says where time, temperature,
    precipitation and wind speed are, by the start of their names; a measure that it does not name is null. Where it
    names no temperature, temperature and precipitation are fields 2 and 3. A file without a
    header has the usual order. One row per line whose time field is a time.
    """
    names = F.transform(F.split("value", ",", -1), lambda name: F.lower(F.trim(name)))
    header = (lines.select("source_file", "line_no", names.alias("names")).where(F.array_contains("names", "time"))
              .groupBy("source_file").agg(F.min_by("names", "line_no").alias("names")))

    def place(name: str) -> Column:
        return F.nullif(F.array_position(F.transform("names", lambda n: n.startswith(name)), True).cast("int"), F.lit(0))

    unnamed = F.col("temperature_at").isNull()
    header = header.select("source_file", F.array_position("names", "time").cast("int").alias("time_at"),
                           *(place(name).alias(f"{name}_at") for name in WEATHER_FIELDS[1:]))
    header = header.withColumns({"precipitation_at": F.when(unnamed, 3).otherwise(F.col("precipitation_at")),
                                 "temperature_at": F.coalesce("temperature_at", F.lit(2))})
    placed = lines.join(header, "source_file", "left")
    positions = {name: F.when(F.col("time_at").isNull(), usual).otherwise(F.col(f"{name}_at")) for usual, name in enumerate(WEATHER_FIELDS, 1)}
    time = F.try_element_at(F.split("value", ",", -1), positions["time"])
    return _typed_hours(placed.where(time.rlike(WEATHER_TIME)), positions, ["source_file"])


def resolve_and_cast(df: DataFrame, spec: dict[str, tuple[str, int]],
                     to: str = "double") -> DataFrame:
    """Add typed columns found by header name, or by zero-based position
    when a file's header differs.

    ``spec`` maps an output name to (header name, fallback position).  Text
    that does not parse gives null.
    """
    cols = {}
    for out, (name, position) in spec.items():
        source = name if name in df.columns else df.columns[position]
        text = F.col(f"`{source}`")
        cols[out] = parse_double(text) if to == "double" else F.trim(text).try_cast(to)
    return df.withColumns(cols)


def clean_housing(raw: DataFrame) -> DataFrame:
    """Parse listing prices, drop listings without price or area, and add
    ``wealth_bracket``.  Other columns stay raw text."""
    return (raw.withColumn("PRICE", parse_currency("PRICE"))
            .transform(lambda df: drop_null_rows(df, ["PRICE", "LOCALITY", "SUBLOCALITY"]))
            .withColumn("wealth_bracket", wealth_bracket("PRICE")))


# The decimal text of a whole number as Spark writes it: no sign but a
# leading minus, no leading zeros, no blanks.
CANONICAL_WHOLE_NUMBER = r"\A(0|-?[1-9][0-9]*)\z"


def zone_lookup(zones: DataFrame) -> DataFrame:
    """The zone lookup with its key read as a whole number once.

    Text columns are kept exactly as written, blanks and ``N/A`` included.
    """
    return zones.select(
        parse_whole_number("LocationID").alias("zone_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"))


def canonical_zone_keys(zones: DataFrame) -> DataFrame:
    """Zone rows whose ``LocationID`` is the canonical decimal text of a
    whole number, keyed by that number as ``zone_key``.

    Joining trips on ``zone_key`` is the same as comparing the decimal text
    of the trip's zone id with ``LocationID``: ``"007"`` or ``" 7"`` match no
    trip, yet the join runs on a bigint key rather than on text.

    The canonical form is tested with a pattern on the text alone: a test
    that compares the text with the parsed key would let the optimizer
    infer a matching text round trip on every trip row of the join.  A
    number too large for a bigint gets a null key and joins nothing.
    """
    return (zones.where(F.col("LocationID").rlike(CANONICAL_WHOLE_NUMBER))
            .withColumn("zone_key", F.col("LocationID").try_cast("bigint")))
