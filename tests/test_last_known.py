"""Last known values of sensors, by the hour and as a live overview, on cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from helpers import T0, multiset, reading_json
from roomsense.operators.last_known import sensor_timeline
from roomsense.schemas import ENVELOPE_SCHEMA
from roomsense.sources.topics import READINGS_TOPIC
from roomsense.streaming.sensor_status import SensorStatusJob

NOON = dt.datetime(2024, 1, 1, 12)
NULL = "null"
READING = "sensor_id int, event_time timestamp, temperature int, humidity int"


def at(hours, minutes=0):
    return NOON + dt.timedelta(hours=hours, minutes=minutes)


def timeline(spark, rows, low, high):
    records = spark.createDataFrame([(low,), (high,), (None,)], "timestamp timestamp")
    return multiset(map(tuple, sensor_timeline(spark.createDataFrame(rows, READING), records).collect()))


def test_values_are_carried_to_every_full_hour(spark):
    rows = [
        (1, at(-30), 18, None),  # long before the first hour
        (1, at(1), 20, None),  # at the very instant of an hour
        (1, at(3, 10), None, 55),
        (1, at(3, 10), 25, 50),  # the same time: the highest value counts for each metric
        (1, at(3, 5), 99, 99),
        (1, None, 1, 1),
        (None, at(3, 59), 7, None),
        (2, at(4, 1), 8, 8),  # after the last hour
    ]
    expected = [
        (1, at(0), 18, None, at(-30)),
        (1, at(1), 20, None, at(1)),
        (1, at(2), 20, None, at(1)),
        (1, at(3), 20, None, at(1)),
        (1, at(4), 25, 55, at(3, 10)),
        (None, at(4), 7, None, at(3, 59)),
    ]
    assert timeline(spark, rows, at(-1, 30), at(4, 30)) == multiset(expected)
    assert timeline(spark, rows * 3, at(0), at(4)) == multiset(expected)


def test_no_full_hour_gives_no_rows(spark):
    assert not timeline(spark, [(1, at(0), 1, 1)], at(0, 10), at(0, 50))


@pytest.mark.parametrize("seed", [1, 2])
def test_status_is_the_same_for_any_split_and_replay(spark, tmp_path, seed):
    texts = [
        reading_json(1, "2024-01-01 12:00:05", 30, 50),
        reading_json(1, "2024-01-01 12:00:09", 31, NULL),
        reading_json(1, "2024-01-01 12:00:09", 33, NULL),
        reading_json(2, "2024-01-03 00:00:00", NULL, NULL),
        reading_json(NULL, "2024-01-01 12:00:00", 850, 1),
        reading_json(3, "no time", 20, 20),
        "{broken",
    ]
    records = [(None, t.encode(), READINGS_TOPIC, 0, i, T0, 0) for i, t in enumerate(texts * 2)]
    random.Random(seed).shuffle(records)
    job = SensorStatusJob(str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    assert job.status(spark).count() == 0
    for batch, rows in enumerate((records[:3], records[3:4], records[4:])):
        for _ in range(1 + batch % 2):
            job._write_batch(spark.createDataFrame(rows, ENVELOPE_SCHEMA), batch)
    newest = lambda second: dt.datetime(2024, 1, 1, 12, 0, second)
    assert multiset(map(tuple, job.status(spark).collect())) == multiset([
        (1, newest(9), 33, newest(9), 50, newest(5)),
        (2, dt.datetime(2024, 1, 3), None, None, None, None),
        (None, newest(0), 850, newest(0), 1, newest(0)),
    ])
