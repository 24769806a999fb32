"""Declared schemas of the records, rules and alerts the jobs exchange."""

from __future__ import annotations

from pyspark.sql import types as T

# Broker record layout shared by every topic, whether Kafka or folder-backed.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The rule file as text: every column but the id is the raw cell.
RULE_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("humidity_min", T.StringType()),
        T.StructField("humidity_max", T.StringType()),
        T.StructField("temperature_min", T.StringType()),
        T.StructField("temperature_max", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

BOUND_COLUMNS = ("humidity_min", "humidity_max", "temperature_min", "temperature_max")

# Window alert JSON as published on the window alert topic.
WINDOW_ALERT_JSON_SCHEMA = T.StructType(
    [
        T.StructField(
            "window",
            T.StructType([T.StructField("start", T.StringType()), T.StructField("end", T.StringType())]),
        ),
        T.StructField("t_avg", T.DoubleType()),
        T.StructField("h_avg", T.DoubleType()),
        T.StructField("code", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# Per-reading alert JSON as published on the temperature and humidity topics.
READING_ALERT_JSON_SCHEMA = T.StructType(
    [
        T.StructField("building_id", T.IntegerType()),
        T.StructField("alert", T.StringType()),
    ]
)
