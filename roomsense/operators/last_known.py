"""The last known values of every sensor, now and at every full hour.

A metric's last known value is its non-null value with the greatest event time, each metric for itself, so a reading
without humidity leaves the last known humidity standing. Of several values at that time the highest counts. These
are maxima, so neither the order of arrival nor repeated readings change them, and they are combined before a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAST_KNOWN = ("last_reported", "last_temperature", "last_humidity")
HOUR = 3_600_000_000


def last_known() -> list[Column]:
    """Aggregates over timed readings: the newest event time, and each metric's newest value with its time."""
    newest = lambda metric: F.max(F.when(F.col(metric).isNotNull(), F.struct("event_time", F.col(metric).alias("value"))))
    return [F.max("event_time").alias("last_reported"), newest("temperature").alias("last_temperature"), newest("humidity").alias("last_humidity")]


def merge_last_known() -> list[Column]:
    """Aggregates that merge rows of :func:`last_known`."""
    return [F.max(c).alias(c) for c in LAST_KNOWN]


def sensor_timeline(readings: DataFrame, records: DataFrame) -> DataFrame:
    """``(sensor_id, hour, temperature, humidity, last_reported)``: last known values at every full hour.

    The hours are those between the first and the last broker ``timestamp`` of the topic's ``records``. A sensor has a row for every
    hour from its first reading on; what it reported at an hour's very instant counts for that hour. Readings without an
    event time are left out, and those without a sensor id count as one sensor.

    Readings are first reduced to one row per sensor and hour, so a sensor that sends a third of all readings leaves no more
    rows than any other. Each of these rows then stands for the hours up to the next one.
    """
    micros = F.unix_micros("timestamp")
    span = records.agg(F.min(micros + F.pmod(-micros, F.lit(HOUR))).alias("first"), F.max(micros - F.pmod(micros, F.lit(HOUR))).alias("last"))
    time = F.unix_micros("event_time")
    reported = readings.where(F.col("event_time").isNotNull()).withColumn("at", time + F.pmod(-time, F.lit(HOUR)))
    reported = reported.groupBy("sensor_id", "at").agg(*last_known())
    # The span is a single row.
    clipped = reported.crossJoin(F.broadcast(span)).withColumn("at", F.greatest("at", "first")).where(F.col("at") <= F.col("last"))
    hourly = clipped.groupBy("sensor_id", "at", "last").agg(*merge_last_known())
    in_order = Window.partitionBy("sensor_id").orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("at").over(in_order) - HOUR, F.col("last"))
    carried = hourly.select("sensor_id", "at", until.alias("until"), *[F.max(c).over(so_far).alias(c) for c in LAST_KNOWN])
    return carried.select(
        "sensor_id",
        F.explode(F.sequence("at", "until", F.lit(HOUR))).alias("hour"),
        F.col("last_temperature.value").alias("temperature"),
        F.col("last_humidity.value").alias("humidity"),
        "last_reported",
    ).withColumn("hour", F.timestamp_micros("hour"))
