"""Turning alerts and readings into outgoing topic records.

An outgoing record is a key and a value. Window alerts get a random UUID key
(or a deterministic key, so readers can deduplicate re-sent alerts), an
emission stamp and a compact JSON value; readings are published with a
random UUID key and a JSON value carrying the event time as wire text.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.functions.alerts import alert_key, random_key, window_alert_json
from roomsense.functions.times import wire_text


def emission_time(clock: _dt.datetime | None = None) -> Column:
    """The emission stamp: a caller-fixed instant, else the batch's processing time.

    ``current_timestamp`` is evaluated once per query, so every row of one
    batch or micro-batch carries the same value.
    """
    if clock is None:
        return F.current_timestamp()
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=_dt.timezone.utc)
    return F.lit(clock.astimezone(_dt.timezone.utc).isoformat()).try_cast("timestamp")


def stamp_alerts(alerts: DataFrame, clock: _dt.datetime | None = None) -> DataFrame:
    return alerts.withColumn("emitted_at", emission_time(clock))


def with_random_keys(alerts: DataFrame) -> DataFrame:
    """A fresh version-4 UUID per alert; a second run gives new keys."""
    return alerts.withColumn("record_key", random_key())


def with_alert_keys(alerts: DataFrame) -> DataFrame:
    """A key that depends only on (window start, rule, metric)."""
    return alerts.withColumn("record_key", alert_key(F.col("window_start"), F.col("rule_id"), F.col("metric")))


def with_alert_json(alerts: DataFrame, emitted_at: Column | None = None) -> DataFrame:
    """Add ``record_value``: the alert as compact JSON in wire field order."""
    stamp = emitted_at if emitted_at is not None else F.col("emitted_at")
    return alerts.withColumn(
        "record_value",
        window_alert_json(
            F.col("window_start"),
            F.col("window_end"),
            F.col("t_avg"),
            F.col("h_avg"),
            F.col("code"),
            F.col("message"),
            stamp,
        ),
    )


def window_alert_records(
    alerts: DataFrame, clock: _dt.datetime | None = None, deterministic_keys: bool = False
) -> DataFrame:
    """Alerts with ``emitted_at``, ``record_key`` and ``record_value`` added."""
    stamped = stamp_alerts(alerts, clock)
    keyed = with_alert_keys(stamped) if deterministic_keys else with_random_keys(stamped)
    return with_alert_json(keyed)


def reading_records(readings: DataFrame) -> DataFrame:
    """Readings as outgoing records: random UUID key, UTF-8 JSON value.

    The value holds ``sensor_id, timestamp, temperature, humidity`` in that
    order, the event time as ``yyyy-MM-dd HH:mm:ss`` UTC with fractions
    truncated; null fields are left out.
    """
    payload = F.struct(
        F.col("sensor_id").alias("sensor_id"),
        wire_text(F.col("event_time")).alias("timestamp"),
        F.col("temperature").alias("temperature"),
        F.col("humidity").alias("humidity"),
    )
    return readings.select(
        random_key().cast("binary").alias("record_key"),
        F.to_json(payload).cast("binary").alias("record_value"),
        "sensor_id",
        "event_time",
        "temperature",
        "humidity",
    )
