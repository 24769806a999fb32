"""Queries whose result SQL cannot state, checked by round trips and brute force."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import multiset
from roomsense.plans import alerts, streams, windows
from roomsense.plans.inputs import sensor_records
from roomsense.operators.readings import usable_readings

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
ALERT_KEY = ["window_start", "rule_id", "metric"]


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def batch_alerts(spark, tables):
    return windows.window_rule_alerts_batch(spark, tables).collect()


def _iso(ts: dt.datetime) -> str:
    return ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"


def test_stamp_alerts_one_value_per_run(spark, tables, batch_alerts):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = alerts.stamp_alerts(spark, tables).collect()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert len(rows) == len(batch_alerts)
    stamps = {r.emitted_at for r in rows}
    assert len(stamps) == 1
    stamp = stamps.pop()
    assert before - dt.timedelta(seconds=1) <= stamp <= after + dt.timedelta(seconds=1)


def test_record_keys_are_fresh_uuids(spark, tables, batch_alerts):
    first = alerts.record_keys(spark, tables).collect()
    second = alerts.record_keys(spark, tables).collect()
    keys = [r.record_key for r in first]
    assert len(keys) == len(batch_alerts) == len(set(keys))
    assert all(UUID4.match(k) for k in keys)
    assert not set(keys) & {r.record_key for r in second}
    assert Counter(tuple(r[c] for c in ALERT_KEY) for r in first) == Counter(
        tuple(r[c] for c in ALERT_KEY) for r in batch_alerts
    )


def test_encode_alerts_decodes_to_the_alerts(spark, tables, batch_alerts):
    by_key = {tuple(r[c] for c in ALERT_KEY): r for r in batch_alerts}
    rows = alerts.encode_alerts(spark, tables).collect()
    assert len(rows) == len(batch_alerts)
    for r in rows:
        alert = by_key[(r.window_start, r.rule_id, r.metric)]
        value = json.loads(r.record_value)
        assert list(value)[0] == "window" and list(value)[-1] == "timestamp"
        assert value["window"] == {"start": _iso(alert.window_start), "end": _iso(alert.window_end)}
        assert value.get("t_avg") == alert.t_avg and value.get("h_avg") == alert.h_avg
        assert value.get("code") == alert.code and value.get("message") == alert.message
        assert value["timestamp"] == "2025-03-17T00:00:00.000Z"
        assert json.dumps(value, separators=(",", ":"), ensure_ascii=False) == r.record_value


def test_windowed_alerts_final_and_records(spark, tables, batch_alerts):
    rows = streams.windowed_alerts(spark, tables).collect()
    cols = ["window_start", "window_end", "rule_id", "metric", "t_avg", "h_avg", "code", "message"]
    assert multiset([tuple(r[c] for c in cols) for r in rows]) == multiset(batch_alerts)
    assert len({r.record_key for r in rows}) == len(rows) and all(UUID4.match(r.record_key) for r in rows)
    assert len({r.emitted_at for r in rows}) == 1
    for r in rows[:200]:
        value = json.loads(r.record_value)
        assert value.get("t_avg") == r.t_avg and value.get("code") == r.code


def test_append_emits_closed_windows_once(spark, tables, batch_alerts):
    rows = streams.windowed_alerts_append(spark, tables).collect()
    readings = usable_readings(sensor_records(spark, tables))
    horizon = readings.agg(F.max("event_time")).first()[0] - dt.timedelta(seconds=10)
    closed = [a for a in batch_alerts if a.window_end <= horizon]
    got = Counter(tuple(r[c] for c in ALERT_KEY) for r in rows)
    assert got == Counter(tuple(a[c] for c in ALERT_KEY) for a in closed)


def test_update_single_batch_emits_every_alert(spark, tables, batch_alerts):
    rows = streams.windowed_alerts_update(spark, tables).collect()
    assert Counter(tuple(r[c] for c in ALERT_KEY) for r in rows) == Counter(
        tuple(a[c] for c in ALERT_KEY) for a in batch_alerts
    )


def test_publish_readings_round_trip(spark, tables):
    rows = alerts.publish_readings(spark, tables).collect()
    keys = [bytes(r.record_key).decode() for r in rows]
    assert len(set(keys)) == len(rows) and all(UUID4.match(k) for k in keys)
    for r in rows:
        value = json.loads(bytes(r.record_value).decode("utf-8"))
        assert list(value) == [k for k in ("sensor_id", "timestamp", "temperature", "humidity") if value.get(k) is not None]
        assert value.get("sensor_id") == r.sensor_id
        assert value.get("temperature") == r.temperature and value.get("humidity") == r.humidity
        if r.event_time is None:
            assert "timestamp" not in value
        else:
            assert value["timestamp"] == r.event_time.strftime("%Y-%m-%d %H:%M:%S")
