"""Operators over the alert topics: parsing, dedup, counts and current state.

Window alerts are re-sent by every complete-mode batch with a new random key
and emission time, so readers need to collapse them; per-reading alerts are
plain texts from which the reading value can be recovered. Every aggregate
here is a ``groupBy`` with map-side partial aggregation, so a window or code
that holds a large share of all records is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.functions.readings import CORRUPT_FIELD
from roomsense.functions.rows import with_values_once
from roomsense.functions.text import STRICT_JSON, is_json_object, utf8_text
from roomsense.functions.times import event_time_lenient, utc_date
from roomsense.schemas import READING_ALERT_JSON_SCHEMA, WINDOW_ALERT_JSON_SCHEMA
from roomsense.sources.topics import HUMIDITY_ALERTS_TOPIC, TEMPERATURE_ALERTS_TOPIC

# Exact forms of per-reading alert texts; group 1 is the reading value.
TEMPERATURE_TEXT_PATTERN = r"^Temperature too high: (-?\d+(\.\d+)?) C\z"
HUMIDITY_TEXT_PATTERN = r"^Humidity out of range: (-?\d+(\.\d+)?)%\z"

ALERT_CONTENT = ("window_start", "window_end", "t_avg", "h_avg", "code", "message")


def _parse_objects(records: DataFrame, schema) -> DataFrame:
    """Decodable JSON-object records with the parsed struct in ``_j``."""
    with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT_FIELD, T.StringType())])
    text = records.select(
        "*", F.col("timestamp").alias("broker_time"), utf8_text(F.col("value")).alias("_text")
    )
    parsed = with_values_once(
        text,
        _j=F.from_json(F.col("_text"), with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, **STRICT_JSON}),
    )
    checked = with_values_once(parsed, _obj=is_json_object(F.col("_text"), F.col("_j"), F.col(f"_j.{CORRUPT_FIELD}")))
    return checked.where(F.col("_obj"))


def parse_window_alerts(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Window alert records as columns; undecodable records give no row."""
    parsed = _parse_objects(records, WINDOW_ALERT_JSON_SCHEMA)
    return parsed.select(
        "partition",
        "offset",
        *keep,
        utf8_text(F.col("key")).alias("record_key"),
        event_time_lenient(F.col("_j.window.start")).alias("window_start"),
        event_time_lenient(F.col("_j.window.end")).alias("window_end"),
        F.col("_j.t_avg").alias("t_avg"),
        F.col("_j.h_avg").alias("h_avg"),
        F.col("_j.code").alias("code"),
        F.col("_j.message").alias("message"),
        event_time_lenient(F.col("_j.timestamp")).alias("emitted_at"),
    )


def reading_value(alert: str = "alert"):
    """Reading value quoted in an alert text of either exact form, else null."""
    a = F.col(alert)
    return (
        F.when(a.rlike(TEMPERATURE_TEXT_PATTERN), F.regexp_extract(a, TEMPERATURE_TEXT_PATTERN, 1).cast("double"))
        .when(a.rlike(HUMIDITY_TEXT_PATTERN), F.regexp_extract(a, HUMIDITY_TEXT_PATTERN, 1).cast("double"))
    )


def alert_text():
    """The string field ``alert``; other JSON values, which the parser turns into text, are null."""
    text = F.col("_j.alert")
    maybe_other = text.rlike(r"\A(?:[-\d\[{]|(?:true|false)\z)")
    value = F.try_variant_get(F.try_parse_json("_text"), "$.alert", "variant")
    return F.when(~maybe_other | (F.schema_of_variant(value) == "STRING"), text)


def parse_reading_alerts(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-reading alert records as building, kind, text and quoted value."""
    parsed = _parse_objects(records, READING_ALERT_JSON_SCHEMA)
    kind = (
        F.when(F.col("topic") == TEMPERATURE_ALERTS_TOPIC, F.lit("temperature"))
        .when(F.col("topic") == HUMIDITY_ALERTS_TOPIC, F.lit("humidity"))
    )
    return parsed.select(
        "partition",
        "offset",
        *keep,
        kind.alias("kind"),
        F.col("_j.building_id").alias("building_id"),
        alert_text().alias("alert"),
    ).withColumn("reading_value", reading_value("alert"))


def alert_dedup(window_alerts: DataFrame) -> DataFrame:
    """One row per distinct alert content, with first/last emission and copies."""
    return window_alerts.groupBy(*ALERT_CONTENT).agg(
        F.min("emitted_at").alias("first_emitted"),
        F.max("emitted_at").alias("last_emitted"),
        F.count(F.lit(1)).alias("copies"),
    )


def alert_counts(window_alerts: DataFrame) -> DataFrame:
    """Distinct alerted windows per UTC day and code; re-emissions count once."""
    timed = window_alerts.where(F.col("window_start").isNotNull())
    distinct = timed.select(utc_date(F.col("window_start")).alias("alert_date"), "code", "window_start").distinct()
    return distinct.groupBy("alert_date", "code").agg(F.count(F.lit(1)).alias("windows"))


def reading_alert_counts(reading_alerts: DataFrame) -> DataFrame:
    """Per-reading alert records per building, kind and UTC day of broker time."""
    return reading_alerts.groupBy(
        "building_id", "kind", utc_date(F.col("broker_time")).alias("alert_date")
    ).agg(F.count(F.lit(1)).alias("alerts"))


def current_alert_parts(window_alerts: DataFrame) -> DataFrame:
    """Per (window_start, code): the newest emission and the emission count.

    The newest record has the greatest ``emitted_at`` (null lowest), then the
    later broker time, greater partition and greater offset. ``max`` over a
    struct orders field by field with nulls lowest, so the same aggregate
    merges results of any batch split: the combined maximum and summed count
    do not depend on how the input was cut.
    """
    timed = window_alerts.where(F.col("window_start").isNotNull())
    return timed.groupBy("window_start", "code").agg(
        F.max(
            F.struct(
                F.col("emitted_at"),
                F.col("broker_time"),
                F.col("partition"),
                F.col("offset"),
                F.col("window_end"),
                F.col("t_avg"),
                F.col("h_avg"),
                F.col("message"),
            )
        ).alias("latest"),
        F.count(F.lit(1)).alias("emissions"),
    )


def current_alert_table(parts: DataFrame) -> DataFrame:
    """Flatten :func:`current_alert_parts` rows into the current alert table."""
    return parts.select(
        "window_start",
        "code",
        F.col("latest.window_end").alias("window_end"),
        F.col("latest.t_avg").alias("t_avg"),
        F.col("latest.h_avg").alias("h_avg"),
        F.col("latest.message").alias("message"),
        F.col("latest.emitted_at").alias("emitted_at"),
        "emissions",
    )


def read_alerts(records: DataFrame) -> DataFrame:
    """Alert records as text, one row per record, undecodable ones flagged."""
    decoded = records.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("value_text"),
    )
    return decoded.withColumn("decodable", is_json_object(F.col("value_text")))


def alert_latency(window_alerts: DataFrame) -> DataFrame:
    """Per window and code: how long after the window closed its alert first went out.

    ``first_emitted`` is the earliest emission stamp of any record of the
    pair; ``latency_seconds`` is that stamp minus the window end (negative
    when an alert for a still-open window was sent, as complete output does).
    """
    timed = window_alerts.where(F.col("window_start").isNotNull() & F.col("emitted_at").isNotNull())
    first = timed.groupBy("window_start", "code").agg(
        F.min("window_end").alias("window_end"),
        F.min("emitted_at").alias("first_emitted"),
        F.count(F.lit(1)).alias("emissions"),
    )
    latency = (F.unix_micros(F.col("first_emitted")) - F.unix_micros(F.col("window_end"))) / 1_000_000
    return first.withColumn("latency_seconds", latency.cast("double"))
