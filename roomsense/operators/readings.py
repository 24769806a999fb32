"""Reading-level operators: parsed readings, limits, alert texts, lateness.

Inputs are topic records in the broker layout; callers choose the topic.
Every operator is a projection or a filter, so it runs unchanged on a
stream and keeps Spark's whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.functions.alerts import (
    HUMIDITY_HIGH,
    HUMIDITY_LOW,
    TEMPERATURE_LIMIT,
    humidity_alert,
    temperature_alert,
)
from roomsense.functions.times import event_time_lenient, event_time_strict, utc_date
from roomsense.operators.records import decode_readings


def parse_readings(records: DataFrame) -> DataFrame:
    """Reading fields of every record, with a ``corrupt`` flag."""
    return decode_readings(records).select(
        "partition",
        "offset",
        "sensor_id",
        F.col("timestamp_text").alias("timestamp"),
        "temperature",
        "humidity",
        "corrupt",
    )


def parse_readings_fractional(records: DataFrame) -> DataFrame:
    """Readings with temperature and humidity as doubles from any JSON number."""
    return decode_readings(records, fractional=True).select(
        "partition", "offset", "sensor_id", "temperature", "humidity"
    )


def flatten_readings(records: DataFrame, strict_time: bool = False) -> DataFrame:
    """Flat readings with an event time: the shape downstream jobs start from."""
    return decode_readings(records, strict_time=strict_time).select(
        "partition", "offset", "broker_time", "sensor_id", "event_time", "temperature", "humidity"
    )


def usable_readings(records: DataFrame, strict_time: bool = False) -> DataFrame:
    """Decodable readings only (JSON objects), duplicates kept."""
    decoded = decode_readings(records, strict_time=strict_time)
    return decoded.where(F.col("reject_reason").isNull())


def high_temperature(records: DataFrame, limit: float = TEMPERATURE_LIMIT) -> DataFrame:
    """Readings strictly above the temperature limit; no lower limit."""
    return (
        usable_readings(records)
        .where(F.col("temperature") > limit)
        .select("partition", "offset", "sensor_id", "temperature")
    )


def humidity_out_of_range(
    records: DataFrame, low: float = HUMIDITY_LOW, high: float = HUMIDITY_HIGH
) -> DataFrame:
    """Readings strictly outside the safe humidity range [low, high]."""
    return (
        usable_readings(records)
        .where((F.col("humidity") < low) | (F.col("humidity") > high))
        .select("partition", "offset", "sensor_id", "humidity")
    )


def alert_texts(
    records: DataFrame,
    limit: float = TEMPERATURE_LIMIT,
    low: float = HUMIDITY_LOW,
    high: float = HUMIDITY_HIGH,
) -> DataFrame:
    """Both per-reading alert texts of every decodable reading (null when quiet)."""
    return usable_readings(records).select(
        "partition",
        "offset",
        F.col("sensor_id").alias("building_id"),
        temperature_alert(F.col("temperature"), limit).alias("temperature_alert"),
        humidity_alert(F.col("humidity"), low, high).alias("humidity_alert"),
    )


def late_readings(records: DataFrame, delay_seconds: float = 10.0) -> DataFrame:
    """Readings that reached the broker more than ``delay_seconds`` after their event time."""
    micros = F.unix_micros(F.col("broker_time")) - F.unix_micros(F.col("event_time"))
    lateness = (micros / 1_000_000).cast("double")
    return (
        usable_readings(records)
        .where(F.col("event_time").isNotNull())
        .select("partition", "offset", "sensor_id", "event_time", "broker_time", lateness.alias("lateness_seconds"))
        .where(F.col("lateness_seconds") > delay_seconds)
    )


def event_time_texts(records: DataFrame) -> DataFrame:
    """Distinct non-null event-time texts of decodable readings."""
    return (
        usable_readings(records)
        .where(F.col("timestamp_text").isNotNull())
        .select(F.col("timestamp_text"))
        .distinct()
    )


def lenient_event_times(records: DataFrame) -> DataFrame:
    texts = event_time_texts(records)
    return texts.select("timestamp_text", event_time_lenient(F.col("timestamp_text")).alias("event_time"))


def strict_event_times(records: DataFrame) -> DataFrame:
    texts = event_time_texts(records)
    return texts.select("timestamp_text", event_time_strict(F.col("timestamp_text")).alias("event_time"))


def sensor_activity(records: DataFrame) -> DataFrame:
    """Per sensor and UTC day of event time: how much it sent and how well.

    ``readings`` counts timed readings; ``temperature_missing`` and
    ``humidity_missing`` count those without a usable metric; first and last
    event time bound the day's activity, and ``max_lateness_seconds`` is the
    largest broker delay. A silent or failing sensor shows as a gap or a high
    missing count. Partial aggregation keeps a chatty sensor from becoming a
    hot spot.
    """
    timed = usable_readings(records).where(F.col("event_time").isNotNull())
    lateness = (F.unix_micros(F.col("broker_time")) - F.unix_micros(F.col("event_time"))) / 1_000_000
    return timed.groupBy("sensor_id", utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("temperature").isNull()).alias("temperature_missing"),
        F.count_if(F.col("humidity").isNull()).alias("humidity_missing"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.max(lateness.cast("double")).alias("max_lateness_seconds"),
    )
