"""Removing redelivered records from a stream.

Each micro-batch is reduced to delivery parts (the earliest copy and the
copy count per delivery) and logged; the deduplicated table is the merge of
all logged parts. The merge uses the same associative aggregates as the batch
query, so any split of the input gives the same deliveries, and a replayed
batch's new attempt supersedes its earlier parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roomsense.operators.records import deliveries, delivery_parts, merge_delivery_parts
from roomsense.streaming.runner import start_query
from roomsense.streaming.sinks import BatchLog

DELIVERY_SCHEMA = (
    "topic string, partition int, offset bigint, broker_time timestamp, key binary, value binary, copies bigint"
)


@dataclass
class DedupJob:
    """Stream records into a log of delivery parts; read the deduplicated deliveries."""

    parts_root: str
    checkpoint: str
    available_now: bool = False
    state_partitions: int | None = None
    trigger_seconds: float | None = None

    @property
    def log(self) -> BatchLog:
        return BatchLog(self.parts_root)

    def _write_batch(self, records: DataFrame, batch_id: int) -> None:
        self.log.write(delivery_parts(records), batch_id)

    def start(self, records: DataFrame):
        return start_query(
            records,
            self._write_batch,
            checkpoint=self.checkpoint,
            available_now=self.available_now,
            trigger_seconds=self.trigger_seconds,
            state_partitions=self.state_partitions,
        )

    def deliveries(self, spark: SparkSession) -> DataFrame:
        parts = self.log.all(spark)
        if parts is None:
            return spark.createDataFrame([], DELIVERY_SCHEMA)
        return deliveries(merge_delivery_parts(parts.drop("batch")))
