"""Streaming jobs run over a tables folder until its topics are exhausted.

Each function takes ``(spark, tables_dir)``, streams a table from its
earliest record with ``availableNow`` (so the run is bounded), writes into a
new folder under the session's work root (``spark.checkpoint.dir``), and
returns what the job's sink holds at the end. The same job classes run
unbounded against Kafka; see :mod:`roomsense.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.operators.readings import usable_readings
from roomsense.operators.windows import window_averages
from roomsense.plans.inputs import rules_text, spread_stream_like
from roomsense.plans.sql import ARCHIVE_CTE, READINGS_CTE, rule_alerts_sql
from roomsense.plans.windows import WINDOW_AVERAGES_SQL
from roomsense.session import run_folder
from roomsense.sources.tables import ALERT_RECORDS, SENSOR_MESSAGES, table_path
from roomsense.sources.topics import (
    ALERT_TOPICS,
    READINGS_TOPIC,
    WINDOW_ALERTS_TOPIC,
    TopicFolder,
    read_export,
    read_export_stream,
)
from roomsense.streaming.archive import ReadingsArchiveJob
from roomsense.streaming.reading_alerts import ReadingAlertJob, alerts_from_records
from roomsense.streaming.relay import TopicRelayJob
from roomsense.streaming.runner import bounded_partitions, run_to_end, start_query
from roomsense.streaming.sensor_status import SensorStatusJob
from roomsense.streaming.sinks import BatchLog, show_batch
from roomsense.streaming.upserts import AlertStateUpsertJob, WindowStatsUpsertJob
from roomsense.streaming.windowed import ALERT_COLUMNS, WindowedAlertJob


def _export_stream(spark: SparkSession, tables_dir: str, name: str, topic: str) -> DataFrame:
    path = table_path(tables_dir, name)
    return spread_stream_like(read_export_stream(spark, path, topic), read_export(spark, path))


def readings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings topic of a tables folder as a stream from its earliest record."""
    return _export_stream(spark, tables_dir, SENSOR_MESSAGES, READINGS_TOPIC)


def windowed_job(spark: SparkSession, tables_dir: str, name: str, **options) -> WindowedAlertJob:
    run = run_folder(spark, name)
    return WindowedAlertJob(
        rules_text=rules_text(spark, tables_dir),
        alert_topics=TopicFolder(f"{run}/topics"),
        output_root=f"{run}/batches",
        checkpoint=f"{run}/checkpoint",
        available_now=True,
        state_partitions=bounded_partitions(spark),
        **options,
    )


def _run_windowed(spark: SparkSession, tables_dir: str, name: str, **options) -> DataFrame:
    job = windowed_job(spark, tables_dir, name, **options)
    run_to_end(job.start(readings_stream(spark, tables_dir)))
    return job.final_alerts(spark)


def windowed_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings topic to window alert topic, complete output, lenient event time."""
    return _run_windowed(spark, tables_dir, "windowed-alerts")


WINDOWED_ALERTS_SQL = rule_alerts_sql()


def windowed_alerts_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windowed alert job with strict event time, each batch shown on the console."""
    final = _run_windowed(spark, tables_dir, "windowed-alerts-strict", strict_time=True, console_rows=20)
    return final.select(*ALERT_COLUMNS, "emitted_at")


WINDOWED_ALERTS_STRICT_SQL = rule_alerts_sql(strict=True)


def windowed_alerts_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append mode: each window's alerts once, after the watermark closes it."""
    return _run_windowed(spark, tables_dir, "windowed-alerts-append", output_mode="append")


def windowed_alerts_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update mode: each batch's alerts for the windows it changed, with the batch id."""
    job = windowed_job(spark, tables_dir, "windowed-alerts-update", output_mode="update")
    run_to_end(job.start(readings_stream(spark, tables_dir)))
    return job.emitted(spark)


def reading_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-reading alerts routed to the temperature and humidity topics, read back."""
    run = run_folder(spark, "reading-alerts")
    topics = TopicFolder(f"{run}/topics")
    job = ReadingAlertJob(
        topics,
        quarantine_root=f"{run}/quarantine",
        checkpoint=f"{run}/checkpoint",
        available_now=True,
        state_partitions=bounded_partitions(spark),
    )
    run_to_end(job.start(readings_stream(spark, tables_dir)))
    return alerts_from_records(topics.read(spark))


READING_ALERTS_SQL = r"""
WITH recs AS (
  SELECT partition, "offset", CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt
  FROM sensor_messages WHERE topic = 'bldg.sensor-readings' AND value IS NOT NULL AND octet_length(value) > 0),
objs AS (
  SELECT * FROM recs WHERE CASE WHEN coalesce(json_valid(txt), false) THEN json_type(txt) = 'OBJECT' ELSE false END),
vals AS (
  SELECT partition, "offset",
         CASE WHEN json_type(txt, '$.sensor_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.sensor_id') AS INTEGER) END AS building_id,
         CASE WHEN json_type(txt, '$.temperature') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.temperature') AS INTEGER) END AS t,
         CASE WHEN json_type(txt, '$.humidity') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.humidity') AS INTEGER) END AS h
  FROM objs)
SELECT 'bldg.temperature-alerts' AS alert_topic, building_id, 'Temperature too high: ' || t || ' C' AS alert,
       partition AS source_partition, "offset" AS source_offset
FROM vals WHERE t > 40
UNION ALL
SELECT 'bldg.humidity-alerts', building_id, 'Humidity out of range: ' || h || '%', partition, "offset"
FROM vals WHERE h < 20 OR h > 80
"""


def window_stats_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window averages kept current in a table keyed by window start."""
    run = run_folder(spark, "window-stats")
    job = WindowStatsUpsertJob(
        f"{run}/table", f"{run}/checkpoint", available_now=True, state_partitions=bounded_partitions(spark)
    )
    run_to_end(job.start(readings_stream(spark, tables_dir)))
    return job.averages(spark)


def alert_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current alert per window and code, upserted from the window alert topic."""
    run = run_folder(spark, "alert-state")
    job = AlertStateUpsertJob(
        f"{run}/table", f"{run}/checkpoint", available_now=True, state_partitions=bounded_partitions(spark)
    )
    stream = _export_stream(spark, tables_dir, ALERT_RECORDS, WINDOW_ALERTS_TOPIC)
    run_to_end(job.start(stream))
    return job.current(spark)


def readings_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings topic as a lasting history table split by day, each delivered reading once."""
    run = run_folder(spark, "archive")
    job = ReadingsArchiveJob(run, f"{run}/checkpoint", available_now=True, state_partitions=bounded_partitions(spark))
    run_to_end(job.start(readings_stream(spark, tables_dir)))
    return job.readings(spark)


READINGS_ARCHIVE_SQL = READINGS_CTE + ARCHIVE_CTE + """
SELECT day, partition, "offset", broker_time, sensor_id, event_time, temperature, humidity FROM archive
"""


def sensor_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per sensor with its last known values, for a live overview."""
    run = run_folder(spark, "sensor-status")
    job = SensorStatusJob(f"{run}/table", f"{run}/checkpoint", available_now=True, state_partitions=bounded_partitions(spark))
    run_to_end(job.start(readings_stream(spark, tables_dir)))
    return job.status(spark)


SENSOR_STATUS_SQL = READINGS_CTE + """,
timed AS (SELECT * FROM readings WHERE event_time IS NOT NULL),
newest AS (
  SELECT *, max(event_time) FILTER (WHERE temperature IS NOT NULL) OVER s AS temperature_at,
         max(event_time) FILTER (WHERE humidity IS NOT NULL) OVER s AS humidity_at
  FROM timed WINDOW s AS (PARTITION BY sensor_id))
SELECT sensor_id, max(event_time) AS last_reported,
       max(temperature) FILTER (WHERE event_time = temperature_at) AS temperature, any_value(temperature_at) AS temperature_at,
       max(humidity) FILTER (WHERE event_time = humidity_at) AS humidity, any_value(humidity_at) AS humidity_at
FROM newest GROUP BY sensor_id
"""


def shared_alert_topic(spark: SparkSession, tables_dir: str, topic: str = "bldg.alerts") -> DataFrame:
    """The three alert topics copied into one topic by three streams that run side by side."""
    run = run_folder(spark, "shared-topic")
    target = TopicFolder(f"{run}/topics")
    jobs = [
        TopicRelayJob(target, topic, f"{run}/checkpoint-{source}", available_now=True).start(
            _export_stream(spark, tables_dir, ALERT_RECORDS, source)
        )
        for source in ALERT_TOPICS
    ]
    for job in jobs:
        run_to_end(job)
    return target.read(spark, topic).select("key", "value", "topic")


SHARED_ALERT_TOPIC_SQL = """
SELECT key, value, 'bldg.alerts' AS topic FROM alert_records
WHERE topic IN ('bldg.window-alerts', 'bldg.temperature-alerts', 'bldg.humidity-alerts')
"""


def console_sink(spark: SparkSession, tables_dir: str, max_rows: int = 20) -> DataFrame:
    """Window averages streamed in complete mode, each batch printed untruncated.

    Returns the rows of the last batch printed.
    """
    run = run_folder(spark, "console")
    log = BatchLog(f"{run}/batches")

    def show(batch: DataFrame, batch_id: int) -> None:
        show_batch(log.write(batch, batch_id), batch_id, max_rows)

    readings = usable_readings(readings_stream(spark, tables_dir))
    stats = window_averages(readings.withWatermark("event_time", "10 seconds"))
    run_to_end(
        start_query(
            stats,
            show,
            f"{run}/checkpoint",
            output_mode="complete",
            available_now=True,
            state_partitions=bounded_partitions(spark),
        )
    )
    last = log.latest(spark)
    if last is None:
        return spark.createDataFrame([], stats.schema)
    return last.orderBy(F.col("window_start"))


CONSOLE_SINK_SQL = WINDOW_AVERAGES_SQL
