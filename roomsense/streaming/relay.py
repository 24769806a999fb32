"""Copying records from one topic to another as a stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roomsense.sources.topics import TopicSink
from roomsense.streaming.runner import start_query


@dataclass
class TopicRelayJob:
    """Copy key and value of every record as they are to one topic, beside any other writers of that topic."""

    topics: TopicSink
    topic: str
    checkpoint: str
    trigger_seconds: float | None = None
    available_now: bool = False

    def _write_batch(self, records: DataFrame, batch_id: int) -> None:
        self.topics.write_batch(records, batch_id, topic=self.topic)

    def start(self, records: DataFrame) -> StreamingQuery:
        return start_query(
            records.select("key", "value"),
            self._write_batch,
            checkpoint=self.checkpoint,
            trigger_seconds=self.trigger_seconds,
            available_now=self.available_now,
        )
