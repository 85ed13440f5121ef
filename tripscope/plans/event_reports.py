"""User events: sessions, weekly active users from stored summaries, and their JSON properties as typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators.sessions import GAP_MINUTES, sessions
from tripscope.session import work_dir
from tripscope.sources.sinks import sink_parquet
from tripscope.sources.tables import EVENTS, read_table

# 2**14 registers: the standard error is 0.8%, and small numbers are nearly exact.
SKETCH_BITS = 14
ACTIVE_DAYS = 7

#: Types of JSON values, by the start of the type that Spark infers. A whole number beyond 64 bits is a decimal without places.
JSON_TYPES = {"BIGINT": "integer", "DECIMAL": "decimal", "DOUBLE": "decimal", "STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object"}
COLUMN_TYPES = {("integer",): "bigint", ("decimal",): "double", ("decimal", "integer"): "double", ("boolean",): "boolean"}
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def event_sessions(events: DataFrame, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    return sessions(events, "user_id", "ts", gap_minutes)


def daily_user_summaries(events: DataFrame) -> DataFrame:
    """A mergeable sketch of the distinct users of every event type and date; a null type is a type of its own."""
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL")
    return known.groupBy("event_type", F.to_date("ts").alias("date")).agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))


def active_users(summaries: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Estimated distinct users in the ``days`` up to each date that has events of the type, from stored summaries alone."""
    reach = F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1)))
    spread = summaries.select("event_type", F.col("date").alias("day"), "users", reach.alias("date"))
    merged = spread.groupBy("event_type", "date").agg(F.hll_union_agg("users").alias("users"), F.max(F.col("day") == F.col("date")).alias("own"))
    return merged.where("own").select("event_type", "date", F.hll_sketch_estimate("users").alias("users"))


def _properties(events: DataFrame) -> Column:
    """The (key, value) entries at the top level of ``props``, a repeated key once; null unless it is a JSON object.

    It is read as the only element of a list, so that text after the object makes it invalid.
    """
    listed = F.from_json(F.concat(F.lit("["), F.col("props"), F.lit("]")), "array<map<string,variant>>", STRICT_JSON)
    entries = F.map_entries(F.when(F.size(listed) == 1, listed[0]))
    return F.filter(entries, lambda e, i: F.array_position(F.transform(entries, lambda x: x["key"]), e["key"]) == i + 1)


def _json_type(value: Column) -> Column:
    name = F.schema_of_variant(value)
    kind = F.when(name.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$"), "integer")
    for start, label in JSON_TYPES.items():
        kind = kind.when(name.startswith(start), label)
    return kind


def props_columns(events: DataFrame) -> DataFrame:
    """Each key at the top level of ``props``: the types of its values, whether they conflict, and the share of events without a value.

    Integers and decimals go together; any other mixture is a conflict. A key with null values only has no types.
    """
    entries = events.select(F.explode(_properties(events)).alias("entry"))
    kinds = entries.select(F.col("entry.key").alias("key"), _json_type(F.col("entry.value")).alias("type"))
    found = kinds.groupBy("key").agg(F.array_sort(F.collect_set("type")).alias("types"), F.count("type").alias("n"))
    conflict = (F.size("types") > 1) & (F.col("types") != F.array(F.lit("decimal"), F.lit("integer")))
    total = events.count()
    return found.select("key", "types", conflict.alias("conflict"), (F.lit(100.0) * (total - F.col("n")) / total).alias("null_pct"))


def typed_events(events: DataFrame, keys: dict[str, list[str]]) -> DataFrame:
    """``events`` with a column for each key of ``props``, given its types; conflicting and nested values are text.

    A column is named after its key, with a number behind it if that name is taken (letter case does not tell names apart).
    """
    def value_of(key: str) -> Column:
        return F.get(F.filter("__entries", lambda e: e["key"] == key), F.lit(0))["value"]

    taken, columns = {c.lower() for c in events.columns}, []
    for key, types in sorted(keys.items()):
        name, n = key, 2
        while name.lower() in taken:
            name, n = f"{key}_{n}", n + 1
        taken.add(name.lower())
        columns.append(F.try_variant_get(value_of(key), "$", COLUMN_TYPES.get(tuple(types), "string")).alias(name))
    return events.withColumn("__entries", _properties(events)).select(*events.columns, *columns)


def write_typed_events(events: DataFrame, out_dir: str) -> DataFrame:
    """Write the report on the keys of ``props`` to ``keys`` and the typed events to ``events``; return the report as read back."""
    sink_parquet(props_columns(events), f"{out_dir}/keys")
    report = events.sparkSession.read.parquet(f"{out_dir}/keys")
    sink_parquet(typed_events(events, {r["key"]: r["types"] for r in report.collect()}), f"{out_dir}/events")  # a row for each column
    return report


def run_event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_sessions(read_table(spark, data_dir, EVENTS))


def run_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one summary for each date and event type, and answer from the stored ones."""
    path = work_dir(spark, "daily-users")
    sink_parquet(daily_user_summaries(read_table(spark, data_dir, EVENTS)), path)
    return active_users(spark.read.parquet(path))


def run_event_props_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_typed_events(read_table(spark, data_dir, EVENTS), work_dir(spark, "typed-events"))
