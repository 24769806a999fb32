"""Small builders of test inputs in the broker record layout."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from roomsense.schemas import ENVELOPE_SCHEMA, RULE_TEXT_SCHEMA
from roomsense.sources.topics import READINGS_TOPIC

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, 12, 0, 0, tzinfo=UTC)


def records(spark: SparkSession, values, topic: str = READINGS_TOPIC, start: dt.datetime = T0) -> DataFrame:
    """Records whose values are the given texts or bytes, one second apart."""
    rows = []
    for i, v in enumerate(values):
        data = v.encode() if isinstance(v, str) else v
        rows.append((f"k{i}".encode(), data, topic, 0, i, start + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def reading_json(sensor_id, when: str, temperature, humidity) -> str:
    return (
        f'{{"sensor_id": {sensor_id}, "timestamp": "{when}", '
        f'"temperature": {temperature}, "humidity": {humidity}}}'
    )


def rules(spark: SparkSession, rows) -> DataFrame:
    """Rule table from (id, hmin, hmax, tmin, tmax, code, message) text rows."""
    return spark.createDataFrame(rows, RULE_TEXT_SCHEMA)


# Made-up rules: one with both bands live, one with a single band, and one whose bands overlap the first one's in part.
BASIC_RULES = [
    (10, "64", "90", "41", "70", "steam", "Sauna left on"),
    (20, "90", "90", "-40", "27", "cool", "Window open in winter"),
    (30, "2", "36", "41.5", "43.5", "arid", "Heater without humidifier"),
]


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.astimezone(UTC).replace(tzinfo=None)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)
