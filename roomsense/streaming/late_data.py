"""What a stream loses to its watermark.

A stream that closes its windows drops the readings that come too late for them. This job runs such a stream, keeps
how many readings each window counted, and compares that with all readings of the topic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomsense.operators.readings import usable_readings
from roomsense.operators.windows import DURATION_SECONDS, SLIDE_SECONDS, window_averages
from roomsense.streaming.runner import start_query
from roomsense.streaming.sinks import BatchLog
from roomsense.streaming.windowed import watermarked


@dataclass
class LateDataJob:
    """Counts readings per window with the watermark of the windowed alert job."""

    counts_root: str
    checkpoint: str
    duration_seconds: int = DURATION_SECONDS
    slide_seconds: int = SLIDE_SECONDS
    delay_seconds: int = 10
    available_now: bool = False
    state_partitions: int | None = None
    trigger_seconds: float | None = None

    def _counts(self, readings: DataFrame) -> DataFrame:
        counted = window_averages(readings, self.duration_seconds, self.slide_seconds, with_count=True)
        return counted.select("window_start", "window_end", "readings")

    def _write_batch(self, counts: DataFrame, batch_id: int) -> None:
        BatchLog(self.counts_root).write_path(counts, batch_id)

    def start(self, records: DataFrame) -> StreamingQuery:
        return start_query(
            self._counts(watermarked(usable_readings(records), self.delay_seconds)),
            self._write_batch,
            checkpoint=self.checkpoint,
            output_mode="update",
            available_now=self.available_now,
            trigger_seconds=self.trigger_seconds,
            state_partitions=self.state_partitions,
        )

    @property
    def _parts(self) -> BatchLog:
        return BatchLog(f"{self.counts_root.rstrip('/')}-whole")

    def count_part(self, records: DataFrame, part: int) -> None:
        """Count all readings of one part of the topic, late or not; this can run beside the stream."""
        self._parts.write_path(self._counts(usable_readings(records)), part)

    def dropped(self, spark: SparkSession, records: DataFrame | None = None) -> DataFrame:
        """Windows that lost readings: all ``readings``, those ``counted`` by the stream, and those ``dropped``.

        All readings are those in ``records`` or, without ``records``, in the parts given to :meth:`count_part`.
        """
        if records is not None:
            whole = self._counts(usable_readings(records))
        else:
            whole = self._parts.all(spark).groupBy("window_start", "window_end").agg(F.sum("readings").alias("readings"))
        emitted = BatchLog(self.counts_root).all(spark)
        # A window's count only grows while it is open, so the greatest one emitted is its last.
        last = whole.limit(0) if emitted is None else emitted
        last = last.groupBy("window_start").agg(F.max("readings").alias("counted"))
        found = whole.join(last, "window_start", "left").withColumn("counted", F.coalesce("counted", F.lit(0)).cast("long"))
        return found.withColumn("dropped", F.col("readings") - F.col("counted")).where("dropped > 0")
