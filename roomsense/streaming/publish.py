"""Publishing readings to a topic from a stream.

Each micro-batch of readings is encoded as records (a random UUID key and a
UTF-8 JSON value) and written to the caller's topic. The encoded batch is
written to a batch log first and copied to the topic from there, so a
replayed batch writes the same keys again rather than new ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.operators.encode import reading_records
from roomsense.sources.topics import TopicSink
from roomsense.streaming.runner import start_query
from roomsense.streaming.sinks import BatchLog


@dataclass
class PublishReadingsJob:
    """Encode a readings stream and write it to one topic."""

    topics: TopicSink
    topic: str
    output_root: str
    checkpoint: str
    available_now: bool = False
    state_partitions: int | None = None
    trigger_seconds: float | None = None

    @property
    def log(self) -> BatchLog:
        return BatchLog(self.output_root)

    def _write_batch(self, readings: DataFrame, batch_id: int) -> None:
        encoded = reading_records(readings)
        written = self.log.write(encoded, batch_id)
        self.topics.write_batch(
            written.select(F.col("record_key").alias("key"), F.col("record_value").alias("value")),
            batch_id,
            topic=self.topic,
        )

    def start(self, readings: DataFrame):
        """``readings`` needs ``sensor_id, event_time, temperature, humidity``."""
        return start_query(
            readings.select("sensor_id", "event_time", "temperature", "humidity"),
            self._write_batch,
            checkpoint=self.checkpoint,
            available_now=self.available_now,
            trigger_seconds=self.trigger_seconds,
            state_partitions=self.state_partitions,
        )
