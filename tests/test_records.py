"""Record decoding, rejection, quality counts, dedup and alert-topic parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import T0, reading_json, records
from roomsense.operators import alert_topics as at
from roomsense.operators import readings as rd
from roomsense.operators import records as rec
from roomsense.schemas import ENVELOPE_SCHEMA
from roomsense.sources.topics import HUMIDITY_ALERTS_TOPIC, TEMPERATURE_ALERTS_TOPIC, WINDOW_ALERTS_TOPIC

# Broken values as a real feed delivers them; made up for the test.
BROKEN = [None, b"", b"\xff\x61bc", '{"sensor_id": 7, "timest', "[1, 2]", "plain text"]


def test_rejected_reasons_and_law(spark):
    good = [reading_json(1, "2024-01-01 12:00:00", 20, 50), '{"sensor_id": "x", "temperature": 41.5}']
    df = records(spark, BROKEN + good)
    rejected = rec.rejected_records(df).orderBy("offset").collect()
    assert [r.reason for r in rejected] == ["empty", "empty", "not_utf8", "not_json_object", "not_json_object", "not_json_object"]
    assert bytes(rejected[2].value) == b"\xff\x61bc"
    kept = rd.usable_readings(df).count()
    assert kept + len(rejected) == df.count()


def test_quality_report_counts(spark):
    values = BROKEN + [
        reading_json(1, "2024-01-01 12:00:00", 20, 50),
        reading_json(1, "yesterday", 20, 50),
        '{"sensor_id": 1, "timestamp": "2024-01-01", "temperature": 20.5, "humidity": 50}',
    ]
    row = rec.record_quality_report(records(spark, values)).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.records, r.empty, r.not_utf8, r.not_json_object, r.incomplete) == (9, 2, 1, 3, 2)
    assert r.day == dt.date(2024, 1, 1)


def test_dedup_collapses_retries_and_exports(spark):
    rows = [
        (b"a", b"v1", "t", 0, 10, T0 + dt.timedelta(seconds=5), 0),
        (b"a", b"v1", "t", 1, 3, T0 + dt.timedelta(seconds=1), 0),   # retry, earlier
        (b"A", b"v1", "t", 0, 11, T0, 0),                             # other key: case matters
        (None, b"v1", "t", 2, 7, T0, 0),
        (None, b"v1", "t", 2, 7, T0, 0),                              # export repeated the row
        (None, b"v1", "t", 2, 8, T0, 0),                              # null key, other offset
        (b"a", b"v1", "u", 0, 1, T0, 0),                              # other topic
    ]
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    out = {(r.topic, r.partition, r.offset): r.copies for r in rec.readings_dedup(df).collect()}
    assert out == {("t", 1, 3): 2, ("t", 0, 11): 1, ("t", 2, 7): 2, ("t", 2, 8): 1, ("u", 0, 1): 1}


def test_decode_envelope_keeps_position(spark):
    df = records(spark, ["x", None, b"\xff"])
    rows = rec.decode_envelope(df).orderBy("offset").collect()
    assert [r.value for r in rows] == ["x", None, None]
    assert rows[0].broker_time == T0.replace(tzinfo=None)
    assert rows[0].timestamp_type == 0


def test_limits_and_lateness(spark):
    values = [
        reading_json(1, "2024-01-01 12:00:00", 40, 20),
        reading_json(2, "2024-01-01 12:00:00", 41, 80),
        reading_json(3, "2024-01-01 11:59:40", 850, 81),
        reading_json(4, "2024-01-01 12:00:30", 30, -1),
        '{"sensor_id": 5, "timestamp": "2024-01-01 12:00:00", "temperature": 41.0, "humidity": 19}',
    ]
    df = records(spark, values)
    assert sorted(r.sensor_id for r in rd.high_temperature(df).collect()) == [2, 3]
    assert sorted(r.sensor_id for r in rd.humidity_out_of_range(df).collect()) == [3, 4, 5]
    late = rd.late_readings(df).collect()
    assert [(r.sensor_id, r.lateness_seconds) for r in late] == [(3, 22.0)]


def test_parse_window_alerts(spark):
    values = [
        '{"window":{"start":"2025-03-05T14:03:00.000Z","end":"2025-03-05T14:04:00.000Z"},"t_avg":41.5,'
        '"h_avg":60.25,"code":"214","message":"Hot","timestamp":"2025-03-05T14:04:11.203Z"}',
        '{"window":{"start":"2025-03-05T14:03:00.000Z","end":"2025-03-05T14:04:00.000Z"},"h_avg":60.25,'
        '"code":"214","message":"Hot","timestamp":"2025-03-05T14:05:11.000Z"}',
        '{"window":{"start":"2025-03-05T14',
    ]
    df = records(spark, values, topic=WINDOW_ALERTS_TOPIC)
    rows = at.parse_window_alerts(df).orderBy("offset").collect()
    assert len(rows) == 2
    assert rows[0].window_start == dt.datetime(2025, 3, 5, 14, 3) and rows[0].t_avg == 41.5
    assert rows[1].t_avg is None and rows[1].emitted_at == dt.datetime(2025, 3, 5, 14, 5, 11)
    state = at.current_alert_table(at.current_alert_parts(at.parse_window_alerts(df, keep=("broker_time",))))
    only = state.collect()
    assert len(only) == 1 and only[0].emissions == 2 and only[0].t_avg is None


def test_parse_reading_alerts(spark):
    temps = records(
        spark,
        ['{"building_id": 7, "alert": "Temperature too high: 41.5 C"}', '{"building_id": 7, "alert": "odd"}'],
        topic=TEMPERATURE_ALERTS_TOPIC,
    )
    hums = records(spark, ['{"building_id": null, "alert": "Humidity out of range: 81%"}', "\x00"], topic=HUMIDITY_ALERTS_TOPIC)
    rows = at.parse_reading_alerts(temps.unionByName(hums)).orderBy("kind", "offset").collect()
    assert [(r.kind, r.building_id, r.reading_value) for r in rows] == [
        ("humidity", None, 81.0),
        ("temperature", 7, 41.5),
        ("temperature", 7, None),
    ]
    counts = at.reading_alert_counts(at.parse_reading_alerts(temps, keep=("broker_time",))).collect()
    assert [(r.building_id, r.kind, r.alerts) for r in counts] == [(7, "temperature", 2)]


def test_read_alerts_flags_undecodable(spark):
    df = records(spark, ['{"a": 1}', b"\xfe{", None], topic=WINDOW_ALERTS_TOPIC)
    rows = at.read_alerts(df).orderBy("offset").collect()
    assert [r.decodable for r in rows] == [True, False, False]
    assert rows[1].value_text is None


def test_alert_counts_ignore_reemissions(spark):
    tpl = (
        '{{"window":{{"start":"{s}","end":"2025-03-05T23:59:30.000Z"}},"t_avg":41.5,"code":"{c}",'
        '"timestamp":"2025-03-06T00:00:01.000Z"}}'
    )
    values = [
        tpl.format(s="2025-03-05T23:58:30.000Z", c="214"),
        tpl.format(s="2025-03-05T23:58:30.000Z", c="214"),
        tpl.format(s="2025-03-05T23:59:00.000Z", c="214"),
        tpl.format(s="2025-03-05T23:59:00.000Z", c="215"),
    ]
    alerts = at.parse_window_alerts(records(spark, values, topic=WINDOW_ALERTS_TOPIC))
    counts = {(r.code, r.windows) for r in at.alert_counts(alerts).collect()}
    assert counts == {("214", 2), ("215", 1)}
    dedup = at.alert_dedup(alerts).where(F.col("code") == "214").orderBy("window_start").collect()
    assert [r.copies for r in dedup] == [2, 1]
