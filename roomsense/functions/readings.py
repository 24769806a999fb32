"""Parsing of sensor reading JSON.

A reading is one JSON object such as
``{"sensor_id": 1042, "timestamp": "2025-03-05 14:03:27", "temperature": 23, "humidity": 48}``.
Metrics count only as JSON integers within int range by default; a fraction
(``41.5``, ``41.0``), a quoted number, null or a missing field gives null for
that field alone and the other fields survive. With ``fractional=True`` the
two metrics are read as doubles from any JSON number instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.functions.text import STRICT_JSON, is_json_object

CORRUPT_FIELD = "_corrupt_record"

# Fields of a reading, in wire order.
READING_FIELDS = ("sensor_id", "timestamp", "temperature", "humidity")


def reading_schema(fractional: bool = False) -> T.StructType:
    metric = T.DoubleType() if fractional else T.IntegerType()
    return T.StructType(
        [
            T.StructField("sensor_id", T.IntegerType()),
            T.StructField("timestamp", T.StringType()),
            T.StructField("temperature", metric),
            T.StructField("humidity", metric),
            T.StructField(CORRUPT_FIELD, T.StringType()),
        ]
    )


def parse_reading(text: Column, fractional: bool = False) -> Column:
    """``from_json`` of a reading; the struct keeps the corrupt-record text."""
    return F.from_json(
        text,
        reading_schema(fractional),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, **STRICT_JSON},
    )


def reading_is_object(text: Column, parsed: Column) -> Column:
    return is_json_object(text, parsed, parsed[CORRUPT_FIELD])
