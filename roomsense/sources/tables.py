"""Named tables stored as Parquet in one folder.

The alerting jobs read three exports laid out side by side in a folder:

* ``sensor_messages``: the readings topic in the broker record layout,
* ``alert_rules``: the alert rule file, every cell but ``id`` as raw text,
* ``alert_records``: the alert topics in the broker record layout.

Each is stored as ``<folder>/<name>.parquet`` (a file or a folder of parts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsense.schemas import ENVELOPE_SCHEMA, RULE_TEXT_SCHEMA

SENSOR_MESSAGES = "sensor_messages"
ALERT_RULES = "alert_rules"
ALERT_RECORDS = "alert_records"

_SCHEMAS = {
    SENSOR_MESSAGES: ENVELOPE_SCHEMA,
    ALERT_RECORDS: ENVELOPE_SCHEMA,
    ALERT_RULES: RULE_TEXT_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one named table with its declared schema (no inference)."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
