"""A live overview of all sensors, kept current by a stream of readings."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomsense.operators.last_known import last_known, merge_last_known
from roomsense.operators.readings import usable_readings
from roomsense.streaming.day_table import DayTable
from roomsense.streaming.runner import start_query


@dataclass
class SensorStatusJob:
    """Keeps each sensor's last known temperature and humidity, and when it last reported.

    The table has one row per sensor and can be read while the job runs. A reading that arrives late never replaces a newer
    one, and the table is the same for any split into batches, replay or restart.
    """

    table_root: str
    checkpoint: str
    available_now: bool = False
    trigger_seconds: float | None = None
    state_partitions: int | None = None
    table: DayTable = field(init=False)

    def __post_init__(self) -> None:
        # One row per sensor, whatever the day: every batch rewrites the table, which grows with the sensors alone.
        self.table = DayTable(self.table_root, ("sensor_id",), merge_last_known, lambda: F.lit(None).cast("date"))

    def _write_batch(self, records: DataFrame, batch_id: int) -> None:
        timed = usable_readings(records).where(F.col("event_time").isNotNull())
        self.table.merge(timed.groupBy("sensor_id").agg(*last_known()), batch_id)

    def start(self, records: DataFrame) -> StreamingQuery:
        return start_query(
            records,
            self._write_batch,
            checkpoint=self.checkpoint,
            available_now=self.available_now,
            trigger_seconds=self.trigger_seconds,
            state_partitions=self.state_partitions,
        )

    def status(self, spark: SparkSession) -> DataFrame:
        """The current row of every sensor heard of so far."""
        rows = self.table.read(spark)
        if rows is None:
            return spark.createDataFrame(
                [], "sensor_id int, last_reported timestamp, temperature int, temperature_at timestamp, humidity int, humidity_at timestamp"
            )
        parts = [F.col(f"last_{m}.{part}").alias(name) for m in ("temperature", "humidity") for part, name in (("value", m), ("event_time", f"{m}_at"))]
        return rows.select("sensor_id", "last_reported", *parts)
