"""Windowed rule alerts as a Structured Streaming job.

Readings stream from a topic, are averaged over sliding event-time windows
with a watermark, matched against the rule bands, stamped, keyed, encoded
as JSON and written to the window alert topic. The plan has one stateful
operator (the window aggregate); the rule bands are a static, size-checked
broadcast joined after it, so the same plan runs in all three output modes:

* ``complete`` re-emits every current alert each batch. It keeps every
  window in state forever, so the watermark only marks lateness; it is the
  default for compatibility with existing alert readers, but it is unbounded.
* ``update`` emits alerts of windows the batch changed; the watermark drops
  readings for closed windows and evicts their state.
* ``append`` emits each window's alerts once, after the watermark closes
  the window. Recommended for long-running jobs.

Each micro-batch is written first to a batch log (so the random keys and
stamps are fixed), then copied from it to the alert topic.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roomsense.operators import encode as enc
from roomsense.operators.readings import usable_readings
from roomsense.operators.rules import rule_alerts
from roomsense.operators.windows import DURATION_SECONDS, SLIDE_SECONDS, window_averages
from roomsense.sources.attempts import remove_folder
from roomsense.sources.topics import WINDOW_ALERTS_TOPIC, TopicSink
from roomsense.streaming.runner import start_query
from roomsense.streaming.sinks import BatchLog, show_batch

ALERT_COLUMNS = ("window_start", "window_end", "rule_id", "metric", "t_avg", "h_avg", "code", "message")
RECORD_COLUMNS = (*ALERT_COLUMNS, "record_key", "record_value", "emitted_at")


def watermarked(readings: DataFrame, delay_seconds: int) -> DataFrame:
    """Readings whose event time closes windows ``delay_seconds`` after their end.

    The watermark follows the event times, but no further than the broker's own clock: a sensor whose clock runs
    ahead closes no window early. Spark takes only a column it watermarks itself as the time of a window, so the
    event time gets that mark from the column that the watermark follows.
    """
    clocked = readings.withColumn("clock", F.least("event_time", "broker_time")).withWatermark("clock", f"{int(delay_seconds)} seconds")
    mark = {"spark.watermarkDelayMs": int(delay_seconds) * 1000}
    return clocked.withColumn("event_time", F.col("event_time").alias("event_time", metadata=mark))


def windowed_alert_rows(
    records: DataFrame,
    rules_text: DataFrame,
    duration_seconds: int = DURATION_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    delay_seconds: int = 10,
    strict_time: bool = False,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Alert rows of a readings stream (or table): windows x firing bands."""
    readings = watermarked(usable_readings(records, strict_time=strict_time), delay_seconds)
    stats = window_averages(readings, duration_seconds, slide_seconds, by=by)
    return rule_alerts(stats, rules_text, by=by)


@dataclass
class WindowedAlertJob:
    """Configuration of one windowed alert stream."""

    rules_text: DataFrame
    alert_topics: TopicSink
    output_root: str
    checkpoint: str
    output_mode: str = "complete"
    duration_seconds: int = DURATION_SECONDS
    slide_seconds: int = SLIDE_SECONDS
    delay_seconds: int = 10
    strict_time: bool = False
    alert_topic: str = WINDOW_ALERTS_TOPIC
    clock: _dt.datetime | None = None
    deterministic_keys: bool = False
    console_rows: int = 0
    trigger_seconds: float | None = None
    available_now: bool = False
    state_partitions: int | None = None
    query_name: str | None = None
    retain_batches: int | None = None
    _schema: T.StructType | None = None
    _written: list = field(default_factory=list)

    def __post_init__(self) -> None:
        if self.retain_batches and self.output_mode != "complete":
            raise ValueError("retain_batches needs complete mode: in other modes each alert is in one batch only")

    @property
    def log(self) -> BatchLog:
        return BatchLog(self.output_root)

    def _empty(self, spark: SparkSession, with_batch: bool = False) -> DataFrame:
        """No batch ran (an empty topic): no alerts, in the output layout."""
        schema = self._schema
        if with_batch:
            schema = T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())])
        return spark.createDataFrame([], schema)

    def _write_batch(self, alerts: DataFrame, batch_id: int) -> None:
        records = enc.window_alert_records(alerts, self.clock, self.deterministic_keys)
        path = self.log.write_path(records.select(*RECORD_COLUMNS), batch_id)
        written = alerts.sparkSession.read.parquet(path)
        if self.console_rows:
            show_batch(written, batch_id, self.console_rows)
        self.alert_topics.write_batch(
            written.selectExpr("CAST(record_key AS BINARY) AS key", "CAST(record_value AS BINARY) AS value"),
            batch_id,
            topic=self.alert_topic,
        )
        self._forget_old_batches(alerts.sparkSession, batch_id, path)

    def _forget_old_batches(self, spark: SparkSession, batch_id: int, path: str) -> None:
        """Keep the log of the last ``retain_batches`` batches this run wrote.

        In complete mode every batch repeats all current alerts, so older
        batches add nothing; without a limit the log grows with batches times
        alerts. Only attempts written by this run are removed.
        """
        self._written.append((int(batch_id), path))
        if not self.retain_batches:
            return
        for old_batch, old_path in [w for w in self._written if w[0] <= batch_id - self.retain_batches]:
            remove_folder(spark, old_path)
            self._written.remove((old_batch, old_path))

    def start(self, records: DataFrame) -> StreamingQuery:
        alerts = windowed_alert_rows(
            records,
            self.rules_text,
            self.duration_seconds,
            self.slide_seconds,
            self.delay_seconds,
            self.strict_time,
        )
        self._schema = enc.window_alert_records(alerts, self.clock, self.deterministic_keys).select(*RECORD_COLUMNS).schema
        return start_query(
            alerts,
            self._write_batch,
            checkpoint=self.checkpoint,
            output_mode=self.output_mode,
            trigger_seconds=self.trigger_seconds,
            available_now=self.available_now,
            query_name=self.query_name,
            state_partitions=self.state_partitions,
        )

    def emitted(self, spark: SparkSession) -> DataFrame:
        """Every row any batch emitted, with the ``batch`` id."""
        rows = self.log.all(spark)
        return rows if rows is not None else self._empty(spark, with_batch=True)

    def final_alerts(self, spark: SparkSession) -> DataFrame:
        """The alert set after the last batch.

        Complete mode: the newest batch. Update mode: per window, rule and
        metric the row of the newest batch that emitted it. Append mode:
        every emitted row.
        """
        if self.output_mode == "complete":
            latest = self.log.latest(spark)
            return latest if latest is not None else self._empty(spark)
        rows = self.log.all(spark)
        if rows is None:
            return self._empty(spark, with_batch=True)
        if self.output_mode == "append":
            return rows
        newest = Window.partitionBy("window_start", "rule_id", "metric").orderBy(F.col("batch").desc())
        return rows.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n", "batch")
