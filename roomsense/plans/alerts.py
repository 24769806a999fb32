"""Queries over the alert topics, outgoing records and topic transports.

Each function takes ``(spark, tables_dir)``. Functions that write topics
write into a new folder under the session's work root (see
:func:`roomsense.session.run_folder`) and return what reading it back gives.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.operators import alert_topics as at
from roomsense.operators import encode as enc
from roomsense.plans.inputs import alert_records, live_readings, sensor_records
from roomsense.plans.sql import rule_alerts_sql
from roomsense.plans.windows import window_rule_alerts_batch
from roomsense.session import run_folder, work_root
from roomsense.sources.topics import (
    ALERT_TOPICS,
    HUMIDITY_ALERTS_TOPIC,
    READINGS_TOPIC,
    TEMPERATURE_ALERTS_TOPIC,
    WINDOW_ALERTS_TOPIC,
    TopicFolder,
    as_records,
)

# Emission instant used when a caller fixes the clock of the encoded alerts.
FIXED_EMISSION = _dt.datetime(2025, 3, 17, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Topic the readings are republished to by ``publish_readings``.
REPUBLISHED_READINGS_TOPIC = READINGS_TOPIC + ".republished"


def _iso_sql(expr: str) -> str:
    """DuckDB: an ISO instant text (``...Z`` or offset) as a UTC timestamp."""
    return (
        rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d{{2}}-\d{{2}}([ T]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})?)?') "
        rf"THEN timezone('UTC', try_cast(CASE WHEN length({expr}) = 10 THEN {expr} || 'T00:00:00+00:00' "
        rf"WHEN {expr} LIKE '%Z' OR substr({expr}, length({expr}) - 5, 1) IN ('+', '-') THEN {expr} "
        rf"ELSE {expr} || '+00:00' END AS TIMESTAMPTZ)) END"
    )


def _objects_sql(topics: tuple[str, ...]) -> str:
    names = ", ".join(f"'{t}'" for t in topics)
    return f"""
WITH recs AS (
  SELECT topic, partition, "offset", timezone('UTC', "timestamp") AS broker_time, key,
         CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt
  FROM alert_records WHERE topic IN ({names})),
objs AS (
  SELECT * FROM recs
  WHERE CASE WHEN coalesce(json_valid(txt), false) THEN json_type(txt) = 'OBJECT' ELSE false END)
"""


def _num_sql(path: str) -> str:
    return (
        f"CASE WHEN json_type(txt, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN try_cast(json_extract_string(txt, '{path}') AS DOUBLE) END"
    )


def _window_alerts(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return at.parse_window_alerts(alert_records(spark, tables_dir, WINDOW_ALERTS_TOPIC), keep)


def _reading_alerts(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    topics = (TEMPERATURE_ALERTS_TOPIC, HUMIDITY_ALERTS_TOPIC)
    return at.parse_reading_alerts(alert_records(spark, tables_dir, topics), keep)


def parse_window_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window alert records as columns, re-emissions and duplicates kept."""
    return _window_alerts(spark, tables_dir)


WINDOW_ALERTS_CTE = _objects_sql((WINDOW_ALERTS_TOPIC,)) + f""",
window_alerts AS (
  SELECT partition, "offset", broker_time,
         CASE WHEN key IS NOT NULL THEN try(decode(key)) END AS record_key,
         {_iso_sql("json_extract_string(txt, '$.window.start')")} AS window_start,
         {_iso_sql("json_extract_string(txt, '$.window.end')")} AS window_end,
         {_num_sql('$.t_avg')} AS t_avg,
         {_num_sql('$.h_avg')} AS h_avg,
         json_extract_string(txt, '$.code') AS code,
         json_extract_string(txt, '$.message') AS message,
         {_iso_sql("json_extract_string(txt, '$.timestamp')")} AS emitted_at
  FROM objs)
"""

PARSE_WINDOW_ALERTS_SQL = WINDOW_ALERTS_CTE + """
SELECT partition, "offset", record_key, window_start, window_end, t_avg, h_avg, code, message, emitted_at
FROM window_alerts
"""


def parse_reading_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-reading alert records as building, kind, text and the quoted value."""
    return _reading_alerts(spark, tables_dir)


READING_ALERTS_CTE = _objects_sql((TEMPERATURE_ALERTS_TOPIC, HUMIDITY_ALERTS_TOPIC)) + r""",
reading_alerts AS (
  SELECT partition, "offset", broker_time,
         CASE topic WHEN 'bldg.temperature-alerts' THEN 'temperature' ELSE 'humidity' END AS kind,
         CASE WHEN json_type(txt, '$.building_id') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(json_extract_string(txt, '$.building_id') AS INTEGER) END AS building_id,
         json_extract_string(txt, '$.alert') AS alert
  FROM objs)
"""

PARSE_READING_ALERTS_SQL = READING_ALERTS_CTE + r"""
SELECT partition, "offset", kind, building_id, alert,
       CASE WHEN regexp_full_match(alert, 'Temperature too high: (-?\d+(\.\d+)?) C')
                 THEN regexp_extract(alert, 'Temperature too high: (-?\d+(\.\d+)?) C', 1)::DOUBLE
            WHEN regexp_full_match(alert, 'Humidity out of range: (-?\d+(\.\d+)?)%')
                 THEN regexp_extract(alert, 'Humidity out of range: (-?\d+(\.\d+)?)%', 1)::DOUBLE END AS reading_value
FROM reading_alerts
"""


def alert_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window alerts collapsed to one row per distinct content."""
    return at.alert_dedup(_window_alerts(spark, tables_dir))


ALERT_DEDUP_SQL = WINDOW_ALERTS_CTE + """
SELECT window_start, window_end, t_avg, h_avg, code, message,
       min(emitted_at) AS first_emitted, max(emitted_at) AS last_emitted, count(*) AS copies
FROM window_alerts GROUP BY ALL
"""


def alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerted windows per UTC day and code."""
    return at.alert_counts(_window_alerts(spark, tables_dir))


ALERT_COUNTS_SQL = WINDOW_ALERTS_CTE + """
SELECT CAST(window_start AS DATE) AS alert_date, code, count(DISTINCT window_start) AS windows
FROM window_alerts WHERE window_start IS NOT NULL GROUP BY ALL
"""


def reading_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-reading alert records per building, kind and day."""
    return at.reading_alert_counts(_reading_alerts(spark, tables_dir, keep=("broker_time",)))


READING_ALERT_COUNTS_SQL = READING_ALERTS_CTE + """
SELECT building_id, kind, CAST(broker_time AS DATE) AS alert_date, count(*) AS alerts
FROM reading_alerts GROUP BY ALL
"""


def alert_state_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current alert per window and code over the whole alert topic, in one batch."""
    alerts = _window_alerts(spark, tables_dir, keep=("broker_time",))
    return at.current_alert_table(at.current_alert_parts(alerts))


ALERT_STATE_UPSERT_SQL = WINDOW_ALERTS_CTE + """
SELECT window_start, code, window_end, t_avg, h_avg, message, emitted_at,
       count(*) OVER (PARTITION BY window_start, code) AS emissions
FROM window_alerts WHERE window_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY window_start, code
                           ORDER BY emitted_at DESC NULLS LAST, broker_time DESC, partition DESC, "offset" DESC) = 1
"""


def alert_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window and code, seconds from the window's end to its first emitted alert."""
    return at.alert_latency(_window_alerts(spark, tables_dir))


ALERT_LATENCY_SQL = WINDOW_ALERTS_CTE + """
SELECT window_start, code, min(window_end) AS window_end, min(emitted_at) AS first_emitted, count(*) AS emissions,
       (epoch_us(min(emitted_at)) - epoch_us(min(window_end))) / 1e6 AS latency_seconds
FROM window_alerts WHERE window_start IS NOT NULL AND emitted_at IS NOT NULL GROUP BY ALL
"""


def read_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three alert topics from their earliest record, as text."""
    return at.read_alerts(alert_records(spark, tables_dir, ALERT_TOPICS))


READ_ALERTS_SQL = """
WITH recs AS (
  SELECT topic, partition, "offset", timezone('UTC', "timestamp") AS broker_time,
         CASE WHEN key IS NOT NULL THEN try(decode(key)) END AS key_text,
         CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS value_text
  FROM alert_records
  WHERE topic IN ('bldg.window-alerts', 'bldg.temperature-alerts', 'bldg.humidity-alerts'))
SELECT *, CASE WHEN coalesce(json_valid(value_text), false) THEN json_type(value_text) = 'OBJECT' ELSE false END AS decodable
FROM recs
"""


def topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings topic's records in the broker layout, bytes unchanged."""
    return sensor_records(spark, tables_dir, READINGS_TOPIC)


TOPIC_SOURCE_SQL = """
SELECT key, value, topic, partition, "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM sensor_messages WHERE topic = 'bldg.sensor-readings'
"""


def route_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-reading alerts written in one pass to the topics they name, read back."""
    rows = alert_records(spark, tables_dir, (TEMPERATURE_ALERTS_TOPIC, HUMIDITY_ALERTS_TOPIC))
    rows = rows.where(F.col("value").isNotNull()).select("topic", "key", "value")
    topics = TopicFolder(run_folder(spark, "route-alerts"))
    topics.write_batch(rows, batch_id=0)
    return topics.read(spark).select("topic", "key", "value")


ROUTE_ALERTS_SQL = """
SELECT topic, key, value FROM alert_records
WHERE topic IN ('bldg.temperature-alerts', 'bldg.humidity-alerts') AND value IS NOT NULL
"""


def topic_sink(spark: SparkSession, tables_dir: str, target: str = WINDOW_ALERTS_TOPIC) -> DataFrame:
    """Window alert records written to a target topic folder and read back."""
    rows = alert_records(spark, tables_dir, WINDOW_ALERTS_TOPIC).select("key", "value")
    topics = TopicFolder(run_folder(spark, "topic-sink"))
    topics.write_batch(rows, batch_id=0, topic=target)
    return as_records(topics.read(spark, target)).select("key", "value", "topic")


TOPIC_SINK_SQL = """
SELECT key, value, topic FROM alert_records WHERE topic = 'bldg.window-alerts'
"""


def encode_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window alerts as compact JSON with a fixed emission instant."""
    alerts = window_rule_alerts_batch(spark, tables_dir)
    encoded = enc.with_alert_json(alerts, enc.emission_time(FIXED_EMISSION))
    return encoded.select("window_start", "rule_id", "metric", "record_value")


def record_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window alerts with a fresh random UUID record key each."""
    keyed = enc.with_random_keys(window_rule_alerts_batch(spark, tables_dir))
    return keyed.select("window_start", "rule_id", "metric", "record_key")


def deterministic_alert_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window alerts with a key derived from window, rule and metric."""
    keyed = enc.with_alert_keys(window_rule_alerts_batch(spark, tables_dir))
    return keyed.select("window_start", "rule_id", "metric", "record_key")


DETERMINISTIC_ALERT_KEYS_SQL = rule_alerts_sql().rstrip().replace(
    "SELECT s.window_start, s.window_end, b.rule_id, b.metric, s.t_avg, s.h_avg, b.code, b.message",
    "SELECT s.window_start, b.rule_id, b.metric, epoch_us(s.window_start) || '/' || b.rule_id || '/' || b.metric AS record_key",
)


def stamp_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window alerts stamped with the batch's processing time."""
    stamped = enc.stamp_alerts(window_rule_alerts_batch(spark, tables_dir))
    return stamped.select("window_start", "rule_id", "metric", "code", "emitted_at")


def publish_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live readings encoded as records and written to a topic folder.

    The encoded rows are checkpointed first so that the random keys written
    to the topic are the same keys returned.
    """
    work_root(spark)
    encoded = enc.reading_records(live_readings(spark, tables_dir)).checkpoint(eager=True)
    topics = TopicFolder(run_folder(spark, "published-readings"))
    topics.write_batch(
        encoded.select(F.col("record_key").alias("key"), F.col("record_value").alias("value")),
        batch_id=0,
        topic=REPUBLISHED_READINGS_TOPIC,
    )
    return encoded
