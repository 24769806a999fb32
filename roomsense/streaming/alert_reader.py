"""Reading the alert topics as a stream that continues where it stopped."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomsense.operators.alert_topics import read_alerts
from roomsense.streaming.runner import start_query
from roomsense.streaming.sinks import BatchLog, show_batch


@dataclass
class AlertReaderJob:
    """Decodes every alert record once into a batch log, from the earliest record or the checkpoint on."""

    output_root: str
    checkpoint: str
    console_rows: int = 0
    trigger_seconds: float | None = None
    available_now: bool = False

    def _write_batch(self, alerts: DataFrame, batch_id: int) -> None:
        written = BatchLog(self.output_root).write(alerts, batch_id)
        if self.console_rows:
            show_batch(written, batch_id, self.console_rows)

    def start(self, records: DataFrame) -> StreamingQuery:
        return start_query(
            read_alerts(records),
            self._write_batch,
            checkpoint=self.checkpoint,
            trigger_seconds=self.trigger_seconds,
            available_now=self.available_now,
        )

    def alerts(self, spark: SparkSession) -> DataFrame | None:
        """Every alert read so far, with the ``batch`` that read it; nothing before the first batch."""
        return BatchLog(self.output_root).all(spark)
