"""Rule file loading, encode/decode round trips, publishing and stopping streams."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from helpers import BASIC_RULES, multiset, reading_json, records, rules
from roomsense.operators import encode as enc
from roomsense.operators.alert_topics import parse_window_alerts
from roomsense.operators.readings import flatten_readings, usable_readings
from roomsense.operators.rules import rule_alerts
from roomsense.operators.windows import window_averages
from roomsense.sources.rules import read_rules_csv, typed_rules
from roomsense.sources.topics import READINGS_TOPIC, WINDOW_ALERTS_TOPIC, TopicFolder, read_export_stream
from roomsense.streaming.publish import PublishReadingsJob
from roomsense.streaming.runner import run_to_end, run_until_stopped, start_query

# A made-up rule file: padded, signed and exponent bounds, an unreadable and an empty one, quotes, and no message.
RULES_CSV = """id,humidity_min,humidity_max,temperature_min,temperature_max,code,message
12, 47.5 ,n/a,-12,+31,0077,"Fan's ""eco"" mode — 節電  "
34,,66,1e1,2.5e1,late,
"""


def test_rules_csv(spark, tmp_path):
    path = tmp_path / "rules.csv"
    path.write_text(RULES_CSV, encoding="utf-8")
    typed = {r.id: tuple(r)[1:] for r in typed_rules(read_rules_csv(spark, str(path))).collect()}
    assert typed == {
        12: (47.5, None, -12.0, 31.0, "0077", 'Fan\'s "eco" mode — 節電  '),
        34: (None, 66.0, 10.0, 25.0, "late", None),
    }


def test_alert_json_round_trip(spark):
    values = [
        reading_json(1, "2024-01-01 12:00:05", 42, 50),
        reading_json(2, "2024-01-01 12:00:07", 43, 15),
        reading_json(3, "2024-01-01 12:00:08", 44, 61),
    ]
    table = rules(spark, BASIC_RULES + [(7, "20", "80", "5", "5", None, "no code"), (8, "20", "80", "5", "5", "mute", None)])
    alerts = rule_alerts(window_averages(usable_readings(records(spark, values))), table)
    clock = dt.datetime(2025, 3, 17, tzinfo=dt.timezone.utc)
    encoded = enc.window_alert_records(alerts, clock=clock, deterministic_keys=True)
    sample = json.loads(encoded.where(F.col("rule_id") == 10).first().record_value)
    assert list(sample) == ["window", "t_avg", "h_avg", "code", "message", "timestamp"]
    assert sample["timestamp"] == "2025-03-17T00:00:00.000Z" and sample["code"] == "steam"
    assert "code" not in json.loads(encoded.where(F.col("rule_id") == 7).first().record_value)
    wire = encoded.select(
        F.col("record_key").cast("binary").alias("key"),
        F.col("record_value").cast("binary").alias("value"),
        F.lit(WINDOW_ALERTS_TOPIC).alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    back = parse_window_alerts(wire).select("window_start", "window_end", "t_avg", "h_avg", "code", "message", "emitted_at")
    original = encoded.select("window_start", "window_end", "t_avg", "h_avg", "code", "message", "emitted_at")
    assert multiset(back.collect()) == multiset(original.collect())


def test_publish_stream_round_trip(spark, tmp_path):
    source = TopicFolder(str(tmp_path / "source"))
    values = [
        reading_json(1, "2024-01-01 12:00:05.750", 42, 50),
        reading_json(2, "2024-01-01T12:00:07+01:00", 43, 15),
        '{"sensor_id": 3, "timestamp": "2024-01-01", "humidity": 61}',
    ]
    source.mirror_batch(records(spark, values), 0)
    out = TopicFolder(str(tmp_path / "out"))
    job = PublishReadingsJob(out, "republished", str(tmp_path / "log"), str(tmp_path / "checkpoint"), available_now=True)
    readings = flatten_readings(source.read_stream(spark, READINGS_TOPIC))
    run_to_end(job.start(readings))
    published = out.read(spark, "republished").select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
    back = flatten_readings(published.withColumn("topic", F.lit(READINGS_TOPIC)))
    got = multiset(back.select("sensor_id", "event_time", "temperature", "humidity").collect())
    expected = multiset(
        [
            (1, dt.datetime(2024, 1, 1, 12, 0, 5), 42, 50),
            (2, dt.datetime(2024, 1, 1, 11, 0, 7), 43, 15),
            (3, dt.datetime(2024, 1, 1, 0, 0, 0), None, 61),
        ]
    )
    assert got == expected
    keys = [bytes(r.key).decode() for r in published.collect()]
    assert len(set(keys)) == 3 and all(len(k) == 36 for k in keys)
    logged = job.log.all(spark).select("record_key").collect()
    assert sorted(bytes(r.record_key).decode() for r in logged) == sorted(keys)


def test_run_until_stopped_stops(spark, tmp_path):
    source = TopicFolder(str(tmp_path / "source"))
    source.mirror_batch(records(spark, [reading_json(1, "2024-01-01 12:00:05", 42, 50)]), 0)
    seen = []
    query = start_query(
        source.read_stream(spark, READINGS_TOPIC),
        lambda df, batch_id: seen.append(batch_id),
        checkpoint=str(tmp_path / "checkpoint"),
        trigger_seconds=1,
    )
    query.processAllAvailable()
    run_until_stopped(query, timeout_seconds=1)
    assert not query.isActive and seen[0] == 0


def test_export_stream_reads_a_single_file_table(spark, data_root):
    import os

    stream = read_export_stream(spark, os.path.join(data_root, "sf0.001", "sensor_messages.parquet"), READINGS_TOPIC)
    assert stream.isStreaming and stream.columns[:2] == ["key", "value"]
