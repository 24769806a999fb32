"""Each delivered reading once, in the form in which readings are kept for good."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.functions.times import utc_date
from roomsense.operators.records import decode_readings

ARCHIVE_COLUMNS = ("day", "partition", "offset", "broker_time", "sensor_id", "event_time", "temperature", "humidity")
ARCHIVE_SCHEMA = (
    "day date, partition int, offset bigint, broker_time timestamp, "
    "sensor_id int, event_time timestamp, temperature int, humidity int"
)


def delivery_id() -> Column:
    """32 bytes that are equal for copies of one delivery.

    Records with a key are copies when key and value are equal, records without one when partition and offset are.
    """
    sha = lambda data: F.unhex(F.sha2(data, 256))
    place = F.concat_ws(":", F.lit("at"), "partition", "offset").cast("binary")
    return sha(F.when(F.col("key").isNotNull(), F.concat(sha(F.col("key")), F.col("value"))).otherwise(place))


def archive_parts(accepted: DataFrame) -> DataFrame:
    """Per delivery of decoded readings with ``delivery``: its earliest copy, ties to the smaller partition and offset."""
    copy = F.struct("broker_time", "partition", "offset", "sensor_id", "temperature", "humidity").alias("first")
    return accepted.select("delivery", "event_time", copy).groupBy("delivery").agg(*merge_parts())


def merge_parts() -> list[Column]:
    """Merge of the parts of one delivery; copies have the same event time."""
    return [F.min("event_time").alias("event_time"), F.min("first").alias("first")]


def archive_day() -> Column:
    return utc_date(F.col("first.broker_time"))


def archive_rows(parts: DataFrame) -> DataFrame:
    """Delivery parts as archive rows."""
    return parts.select(archive_day().alias("day"), *[c if c == "event_time" else f"first.{c}" for c in ARCHIVE_COLUMNS[1:]])


def archived_readings(records: DataFrame) -> DataFrame:
    """The archive of a whole table of readings records."""
    decoded = decode_readings(records, keep=("key", "value"))
    return archive_rows(archive_parts(decoded.where(F.col("reject_reason").isNull()).withColumn("delivery", delivery_id())))
