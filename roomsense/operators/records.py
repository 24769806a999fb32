"""Record-level operators: decoding, rejection, quality counts and dedup.

All of these take topic records in the broker layout (``key, value, topic,
partition, offset, timestamp, timestampType``) and work the same on a batch
table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.functions.readings import CORRUPT_FIELD, parse_reading, reading_is_object
from roomsense.functions.rows import with_values_once
from roomsense.functions.text import utf8_text
from roomsense.functions.times import event_time, utc_date

# Reasons a readings record cannot be decoded, in the order they are tested.
REASON_EMPTY = "empty"
REASON_NOT_UTF8 = "not_utf8"
REASON_NOT_JSON_OBJECT = "not_json_object"


def decode_envelope(records: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, with the record position kept."""
    return records.select(
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("timestampType").alias("timestamp_type"),
    )


def decode_readings(
    records: DataFrame,
    fractional: bool = False,
    strict_time: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per record with the reading fields and the reject reason.

    Output columns: ``topic, partition, offset, broker_time`` (plus any
    record columns named in ``keep``), ``reject_reason`` (null, ``empty``,
    ``not_utf8`` or ``not_json_object``), ``sensor_id, timestamp_text,
    temperature, humidity, corrupt, event_time``. A rejected record has all
    reading fields null. ``corrupt`` is true for rejected records and for
    objects whose sensor id or metrics hold a value that is not a JSON
    integer (a double with ``fractional``).
    """
    base = records.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        *keep,
        F.col("value").alias("_bytes"),
        utf8_text(F.col("value")).alias("_text"),
    )
    parsed = with_values_once(base, _r=parse_reading(F.col("_text"), fractional))
    checked = with_values_once(
        parsed,
        reject_reason=F.when(F.col("_bytes").isNull() | (F.length(F.col("_bytes")) == 0), F.lit(REASON_EMPTY))
        .when(F.col("_text").isNull(), F.lit(REASON_NOT_UTF8))
        .when(~reading_is_object(F.col("_text"), F.col("_r")), F.lit(REASON_NOT_JSON_OBJECT)),
    )
    ok = F.col("reject_reason").isNull()
    timestamp_text = F.when(ok, F.col("_r.timestamp"))
    fields = with_values_once(
        checked,
        sensor_id=F.when(ok, F.col("_r.sensor_id")),
        timestamp_text=timestamp_text,
        temperature=F.when(ok, F.col("_r.temperature")),
        humidity=F.when(ok, F.col("_r.humidity")),
        corrupt=~ok | F.col(f"_r.{CORRUPT_FIELD}").isNotNull(),
        event_time=event_time(timestamp_text, strict_time),
    )
    return fields.select(
        "topic",
        "partition",
        "offset",
        "broker_time",
        *keep,
        "reject_reason",
        "sensor_id",
        "timestamp_text",
        "temperature",
        "humidity",
        "corrupt",
        "event_time",
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with the reason and the raw bytes.

    Rejected rows plus kept rows always equal the input rows; a JSON object
    with wrong-typed, null or missing fields is kept.
    """
    decoded = decode_readings(records, keep=("value",))
    return decoded.where(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "broker_time", F.col("reject_reason").alias("reason"), "value"
    )


def record_quality_report(records: DataFrame) -> DataFrame:
    """Daily counts per topic: records, rejects by reason, incomplete readings.

    ``incomplete`` counts decodable records whose sensor id, temperature,
    humidity or lenient event time is null. One shuffle, with map-side
    partial counts, so a topic or day holding most rows is no hot spot.
    """
    decoded = decode_readings(records)
    reason = F.col("reject_reason")
    incomplete = reason.isNull() & (
        F.col("sensor_id").isNull()
        | F.col("temperature").isNull()
        | F.col("humidity").isNull()
        | F.col("event_time").isNull()
    )
    return decoded.groupBy("topic", utc_date(F.col("broker_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(reason == REASON_EMPTY).alias("empty"),
        F.count_if(reason == REASON_NOT_UTF8).alias("not_utf8"),
        F.count_if(reason == REASON_NOT_JSON_OBJECT).alias("not_json_object"),
        F.count_if(incomplete).alias("incomplete"),
    )


DELIVERY_KEYS = ("topic", "_k", "_v", "_p", "_o")


def delivery_parts(records: DataFrame) -> DataFrame:
    """Per delivery: the earliest copy seen and the number of copies.

    Records with a key are the same delivery when topic, key and value bytes
    are equal; records without a key only when topic, partition and offset
    are equal. The earliest copy is the least (broker time, partition,
    offset). ``min`` over a struct is a partial aggregate, so a delivery
    repeated very many times is combined map-side before the shuffle, and
    parts of any split of the input merge into the same result.
    """
    keyed = F.col("key").isNotNull()
    return records.groupBy(
        "topic",
        F.col("key").alias("_k"),
        F.when(keyed, F.col("value")).alias("_v"),
        F.when(~keyed, F.col("partition")).alias("_p"),
        F.when(~keyed, F.col("offset")).alias("_o"),
    ).agg(
        F.min(
            F.struct(
                F.col("timestamp"),
                F.col("partition"),
                F.col("offset"),
                F.when(~keyed, F.col("value")).alias("value"),
            )
        ).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )


def merge_delivery_parts(parts: DataFrame) -> DataFrame:
    """Combine delivery parts computed over separate slices of the records."""
    return parts.groupBy(*DELIVERY_KEYS).agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))


def deliveries(parts: DataFrame) -> DataFrame:
    """One row per delivery: the kept copy's position, bytes and the copy count."""
    return parts.select(
        "topic",
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        F.col("first.timestamp").alias("broker_time"),
        F.col("_k").alias("key"),
        F.coalesce(F.col("_v"), F.col("first.value")).alias("value"),
        F.col("copies").cast("long").alias("copies"),
    )


def readings_dedup(records: DataFrame) -> DataFrame:
    """One row per delivery, collapsing producer retries and export repeats."""
    return deliveries(delivery_parts(records))
