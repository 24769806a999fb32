"""The readings archive: each delivery once, whatever the batches, replays and order of arrival."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from helpers import T0, multiset, reading_json
from roomsense.operators.archive import archived_readings
from roomsense.schemas import ENVELOPE_SCHEMA
from roomsense.sources.topics import READINGS_TOPIC, TopicFolder
from roomsense.streaming.archive import ReadingsArchiveJob
from roomsense.streaming.runner import run_to_end

DAY = dt.timedelta(days=1)


def record(key, value, offset, when, partition=0):
    return (key and key.encode(), value and value.encode(), READINGS_TOPIC, partition, offset, when, 0)


def frame(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def archive(rows):
    return multiset((r.day.isoformat(), r.partition, r.offset, r.sensor_id, r.temperature) for r in rows.collect())


def test_an_earlier_copy_moves_a_reading_and_other_days_stay(spark, tmp_path):
    timed, untimed = reading_json(1, "2024-01-02 00:00:01", 20, 50), '{"sensor_id": 2, "temperature": 21}'
    job = ReadingsArchiveJob(str(tmp_path / "archive"), str(tmp_path / "checkpoint"))
    other = reading_json(3, "2023-12-25 10:00:00", 22, 50)
    job._write_batch(frame(spark, [record("a", timed, 5, T0 + DAY), record("b", untimed, 6, T0 + DAY), record("c", other, 1, T0 - 7 * DAY)]), 0)
    first = job.table.days(spark)
    assert archive(job.readings(spark)) == multiset([("2024-01-02", 0, 5, 1, 20), ("2024-01-02", 0, 6, 2, 21), ("2023-12-25", 0, 1, 3, 22)])

    late = [record("a", timed, 3, T0), record("b", untimed, 4, T0), record("a", timed, 9, T0 + 2 * DAY), record("d", "{broken", 8, T0), record("e", None, 7, T0)]
    for _ in range(2):
        job._write_batch(frame(spark, late), 1)
    moved = multiset([("2024-01-01", 0, 3, 1, 20), ("2024-01-01", 0, 4, 2, 21), ("2023-12-25", 0, 1, 3, 22)])
    assert archive(job.readings(spark)) == moved
    assert job.table.days(spark)["2023-12-25"] == first["2023-12-25"]
    assert sorted((r.offset, r.reason) for r in job.rejected(spark).collect()) == [(7, "empty"), (8, "not_json_object")]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_and_a_restart_give_the_same_archive(spark, tmp_path, seed):
    rng, rows = random.Random(seed), []
    for i in range(60):
        key = rng.choice([None, f"k{i}"])
        value = reading_json(i % 7, f"2024-01-0{rng.randint(1, 4)} 10:00:0{i % 10}", 20 + i, 50) if i % 5 else '{"sensor_id": 9}'
        when = T0 + rng.randint(0, 3) * DAY
        copies = [record(key, value, i, when)]
        if key:
            copies += [record(key, value, 100 * (n + 1) + i, when + rng.randint(-2, 2) * DAY, n) for n in range(rng.randint(0, 2))]
        rows += copies + copies[:1] * rng.randint(0, 1)
    rng.shuffle(rows)
    source = TopicFolder(str(tmp_path / "source"))
    job = ReadingsArchiveJob(str(tmp_path / "archive"), str(tmp_path / "checkpoint"), available_now=True)
    for batch in range(3):
        source.mirror_batch(frame(spark, rows[batch::3]).coalesce(1), batch)
        if batch:
            run_to_end(job.start(source.read_stream(spark, READINGS_TOPIC, max_files_per_trigger=1)))
    assert multiset(job.readings(spark).collect()) == multiset(archived_readings(frame(spark, rows)).collect())
