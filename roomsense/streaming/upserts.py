"""Streams that keep keyed tables current.

Each micro-batch is reduced to partial aggregates per key (sums and counts,
or the newest-record struct) and merged into a :class:`DayTable`, which
rewrites only the days that the batch has windows on. The partial aggregates
combine associatively, so the table after the whole input is the same for any
split into batches, and no reading is ever dropped for lateness. The stream
itself keeps no state: the table is the state.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.times import utc_date
from roomsense.operators.alert_topics import current_alert_parts, current_alert_table, parse_window_alerts
from roomsense.operators.readings import usable_readings
from roomsense.operators.windows import DURATION_SECONDS, SLIDE_SECONDS, window_of
from roomsense.streaming.day_table import DayTable
from roomsense.streaming.runner import start_query


def window_day() -> Column:
    """The UTC day on which a row's window starts."""
    return utc_date(F.col("window_start"))


def window_partials(
    readings: DataFrame, duration_seconds: int = DURATION_SECONDS, slide_seconds: int = SLIDE_SECONDS
) -> DataFrame:
    """Per window: readings, and sum and count of each metric."""
    grouped = readings.groupBy(window_of(F.col("event_time"), duration_seconds, slide_seconds).alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("temperature").alias("t_sum"),
        F.count("temperature").alias("t_count"),
        F.sum("humidity").alias("h_sum"),
        F.count("humidity").alias("h_count"),
    )
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "readings",
        "t_sum",
        "t_count",
        "h_sum",
        "h_count",
    )


def window_combine() -> list:
    """Merge of window partials: every part is a sum."""
    return [F.sum(c).alias(c) for c in ("readings", "t_sum", "t_count", "h_sum", "h_count")]


def averages_from_partials(table: DataFrame) -> DataFrame:
    return table.select(
        "window_start",
        "window_end",
        (F.col("t_sum") / F.nullif(F.col("t_count"), F.lit(0))).cast("double").alias("t_avg"),
        (F.col("h_sum") / F.nullif(F.col("h_count"), F.lit(0))).cast("double").alias("h_avg"),
    )


@dataclass
class WindowStatsUpsertJob:
    """Stream readings into a table of current window averages keyed by window."""

    table_root: str
    checkpoint: str
    duration_seconds: int = DURATION_SECONDS
    slide_seconds: int = SLIDE_SECONDS
    available_now: bool = False
    state_partitions: int | None = None
    trigger_seconds: float | None = None
    table: DayTable = field(init=False)

    def __post_init__(self) -> None:
        self.table = DayTable(self.table_root, ("window_start", "window_end"), window_combine, window_day)

    def start(self, records: DataFrame):
        def merge(batch: DataFrame, batch_id: int) -> None:
            readings = usable_readings(batch)
            self.table.merge(window_partials(readings, self.duration_seconds, self.slide_seconds), batch_id)

        return start_query(
            records,
            merge,
            checkpoint=self.checkpoint,
            available_now=self.available_now,
            trigger_seconds=self.trigger_seconds,
            state_partitions=self.state_partitions,
        )

    def averages(self, spark: SparkSession) -> DataFrame:
        current = self.table.read(spark)
        if current is None:
            return spark.createDataFrame([], "window_start timestamp, window_end timestamp, t_avg double, h_avg double")
        return averages_from_partials(current)


def alert_combine() -> list:
    """Merge of alert parts: the newest record wins, emission counts add up."""
    return [F.max("latest").alias("latest"), F.sum("emissions").alias("emissions")]


@dataclass
class AlertStateUpsertJob:
    """Stream window alert records into a table of the current alert per window and code."""

    table_root: str
    checkpoint: str
    available_now: bool = False
    state_partitions: int | None = None
    trigger_seconds: float | None = None
    table: DayTable = field(init=False)

    def __post_init__(self) -> None:
        self.table = DayTable(self.table_root, ("window_start", "code"), alert_combine, window_day)

    def start(self, records: DataFrame):
        def merge(batch: DataFrame, batch_id: int) -> None:
            alerts = parse_window_alerts(batch, keep=("broker_time",))
            self.table.merge(current_alert_parts(alerts), batch_id)

        return start_query(
            records,
            merge,
            checkpoint=self.checkpoint,
            available_now=self.available_now,
            trigger_seconds=self.trigger_seconds,
            state_partitions=self.state_partitions,
        )

    def current(self, spark: SparkSession) -> DataFrame:
        current = self.table.read(spark)
        if current is None:
            return spark.createDataFrame(
                [],
                "window_start timestamp, code string, window_end timestamp, t_avg double, h_avg double, "
                "message string, emitted_at timestamp, emissions bigint",
            )
        return current_alert_table(current)
