"""Physical plans: pushed filters, pruned scans, broadcast joins, no Python, one state operator."""

from __future__ import annotations

import os

import pytest

from helpers import BASIC_RULES, reading_json, records, rules
from roomsense.operators.rules import match_bands, rule_bands
from roomsense.plans import windows
from roomsense.sources.topics import KafkaConnection, KafkaTopics, READINGS_TOPIC, TopicFolder
from roomsense.streaming.runner import run_to_end
from roomsense.streaming.windowed import WindowedAlertJob

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, data_root):
    plan = _plan(windows.window_rule_alerts_batch(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EqualTo(topic,bldg.sensor-readings)" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_parse_runs_once_per_record(spark, data_root):
    plan = _plan(windows.window_rule_alerts_batch(spark, os.path.join(data_root, "sf0.001")))
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert all("from_json" not in line for line in filters)


def test_large_band_tables_are_not_broadcast(spark):
    stats = spark.createDataFrame(
        [("2024-01-01 12:00:00", "2024-01-01 12:01:00", 43.0, 50.0)],
        "window_start string, window_end string, t_avg double, h_avg double",
    )
    joined = match_bands(stats, rule_bands(rules(spark, BASIC_RULES)), max_broadcast_bands=1)
    plan = _plan(joined)
    assert "_bucket" in plan
    assert sorted(r.rule_id for r in joined.collect()) == [10, 30]


def test_stream_has_one_state_operator(spark, tmp_path):
    source = TopicFolder(str(tmp_path / "source"))
    values = [reading_json(1, "2024-01-01 12:00:05", 42, 50), reading_json(2, "2024-01-01 12:00:35", 44, 70)]
    source.mirror_batch(records(spark, values), 0)
    job = WindowedAlertJob(
        rules_text=rules(spark, BASIC_RULES),
        alert_topics=TopicFolder(str(tmp_path / "topics")),
        output_root=str(tmp_path / "batches"),
        checkpoint=str(tmp_path / "checkpoint"),
        available_now=True,
    )
    query = run_to_end(job.start(source.read_stream(spark, READINGS_TOPIC)))
    progress = [p for p in query.recentProgress if p["numInputRows"]]
    assert len(progress[0]["stateOperators"]) == 1


def test_kafka_options_come_from_the_caller():
    # Made-up broker address and credentials, for the test only.
    secret = "org.apache.kafka.common.security.plain.PlainLoginModule required username='u' password='p';"
    topics = KafkaTopics(
        KafkaConnection(
            "broker-1:9092",
            {"security.protocol": "SASL_SSL", "sasl.mechanism": "PLAIN", "kafka.sasl.jaas.config": secret},
        )
    )
    opts = topics.source_options([READINGS_TOPIC, "other"], max_per_batch=600)
    assert opts == {
        "kafka.bootstrap.servers": "broker-1:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": secret,
        "subscribe": f"{READINGS_TOPIC},other",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "600",
    }
    assert topics.sink_options("alerts")["topic"] == "alerts"
    assert "password" not in repr(topics)
