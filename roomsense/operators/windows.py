"""Event-time windows over readings.

Windows are ``[s, s + duration)`` for every ``s`` that is a multiple of
``slide`` since the epoch, so a reading lies in ``duration / slide`` windows
(two for the one-minute window sliding by 30 seconds). A reading with a null
event time lies in none. Everything is built on Spark's ``window`` grouping
expression, so the same operator drives batch jobs and stateful streams, and
the aggregation is split into map-side partial and final stages: a window or
sensor holding a third of all readings is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DURATION_SECONDS = 60
SLIDE_SECONDS = 30


def window_of(event_time: Column, duration_seconds: int = DURATION_SECONDS, slide_seconds: int = SLIDE_SECONDS) -> Column:
    return F.window(event_time, f"{duration_seconds} seconds", f"{slide_seconds} seconds")


def sliding_windows(
    readings: DataFrame, duration_seconds: int = DURATION_SECONDS, slide_seconds: int = SLIDE_SECONDS
) -> DataFrame:
    """One row per reading and window containing it."""
    return readings.select(
        "partition",
        "offset",
        "event_time",
        window_of(F.col("event_time"), duration_seconds, slide_seconds).alias("w"),
    ).select(
        "partition",
        "offset",
        "event_time",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
    )


def window_averages(
    readings: DataFrame,
    duration_seconds: int = DURATION_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    by: tuple[str, ...] = (),
    with_count: bool = False,
) -> DataFrame:
    """Mean temperature and humidity per window (and optional grouping keys).

    Sensors are pooled unless ``by`` names grouping columns such as
    ``sensor_id``; a null key forms its own group. Means skip null metrics
    and are null when a window has none. ``readings`` counts the timed
    readings when ``with_count`` is set.
    """
    aggs = [F.avg("temperature").alias("t_avg"), F.avg("humidity").alias("h_avg")]
    if with_count:
        aggs.insert(0, F.count(F.lit(1)).alias("readings"))
    grouped = readings.groupBy(*by, window_of(F.col("event_time"), duration_seconds, slide_seconds).alias("w")).agg(*aggs)
    return grouped.select(
        *by,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *[a for a in ("readings", "t_avg", "h_avg") if a in grouped.columns],
    )


def sensor_share(
    readings: DataFrame, duration_seconds: int = DURATION_SECONDS, slide_seconds: int = SLIDE_SECONDS
) -> DataFrame:
    """Per window: readings, sensors, and the share of the busiest sensor.

    A pooled average is dominated by a chatty sensor when its share is high.
    Counting per (window, sensor) first and then per window keeps both steps
    partial aggregates, so a sensor sending a third of all readings is
    combined before each shuffle.
    """
    per_sensor = readings.groupBy(
        window_of(F.col("event_time"), duration_seconds, slide_seconds).alias("w"), "sensor_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_window = per_sensor.groupBy("w").agg(
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("sensors"),
        F.max("n").alias("busiest"),
    )
    return per_window.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "readings",
        "sensors",
        (F.col("busiest") / F.col("readings")).alias("busiest_share"),
    )
