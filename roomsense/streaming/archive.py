"""Keeping the readings topic as a lasting history table.

Topics forget their records after some days. This job keeps every delivered reading once, in a table split by the day
on which the broker took it, and sets records that cannot be decoded aside with their reason. A delivery that comes
again is counted once however far its copies lie apart; if an earlier copy turns up late, the reading moves to that
copy's day.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomsense.operators.archive import ARCHIVE_SCHEMA, archive_day, archive_parts, archive_rows, delivery_id, merge_parts
from roomsense.operators.records import decode_readings
from roomsense.sources.attempts import remove_folder
from roomsense.streaming.day_table import DayTable
from roomsense.streaming.runner import start_query
from roomsense.streaming.sinks import BatchLog

REJECTED_SCHEMA = "partition int, offset bigint, broker_time timestamp, reason string, value binary"


@dataclass
class ReadingsArchiveJob:
    """Stream readings records into ``<root>/table``, and undecodable ones into ``<root>/rejected``."""

    root: str
    checkpoint: str
    available_now: bool = False
    state_partitions: int | None = None
    trigger_seconds: float | None = None
    table: DayTable = field(init=False)

    def __post_init__(self) -> None:
        self.table = DayTable(f"{self.root}/table", ("delivery",), merge_parts, archive_day, shared="event_time")

    @property
    def quarantine(self) -> BatchLog:
        return BatchLog(f"{self.root}/rejected")

    def _write_batch(self, records: DataFrame, batch_id: int) -> None:
        decoded = decode_readings(records, keep=("key", "value")).select(
            "partition", "offset", "broker_time", "sensor_id", "event_time", "temperature", "humidity",
            F.col("reject_reason").alias("reason"),
            F.when(F.col("reject_reason").isNull(), delivery_id()).alias("delivery"),
            F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"),
        )
        # Both outputs come from rows decoded once and stored, which a lost executor cannot take along.
        path = BatchLog(f"{self.root}/decoded").write_path(decoded, batch_id)
        stored = records.sparkSession.read.parquet(path)
        rejected = stored.where(F.col("reason").isNotNull())
        self.quarantine.write_path(rejected.select("partition", "offset", "broker_time", "reason", "value"), batch_id)
        self.table.merge(archive_parts(stored.where(F.col("reason").isNull())), batch_id)
        remove_folder(records.sparkSession, path)

    def start(self, records: DataFrame) -> StreamingQuery:
        return start_query(
            records,
            self._write_batch,
            checkpoint=self.checkpoint,
            available_now=self.available_now,
            trigger_seconds=self.trigger_seconds,
            state_partitions=self.state_partitions,
        )

    def readings(self, spark: SparkSession) -> DataFrame:
        """The archive as it is now."""
        parts = self.table.read(spark)
        return spark.createDataFrame([], ARCHIVE_SCHEMA) if parts is None else archive_rows(parts)

    def rejected(self, spark: SparkSession) -> DataFrame:
        """The records set aside, with the reason."""
        rows = self.quarantine.all(spark)
        return spark.createDataFrame([], REJECTED_SCHEMA) if rows is None else rows.drop("batch")
