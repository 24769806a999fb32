"""Streaming jobs: output modes, watermark, restarts, replays and idempotent sinks."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from helpers import BASIC_RULES, multiset, reading_json, records, rules
from roomsense.operators.readings import usable_readings
from roomsense.operators.rules import match_bands, rule_alerts, rule_bands
from roomsense.operators.windows import window_averages
from roomsense.sources.topics import READINGS_TOPIC, TEMPERATURE_ALERTS_TOPIC, TopicFolder
from roomsense.streaming.alert_reader import AlertReaderJob
from roomsense.streaming.day_table import DayTable
from roomsense.streaming.late_data import LateDataJob
from roomsense.streaming.relay import TopicRelayJob
from roomsense.streaming.runner import run_to_end
from roomsense.streaming.upserts import AlertStateUpsertJob, WindowStatsUpsertJob
from roomsense.streaming.windowed import WindowedAlertJob

# Readings per batch as (time on 2024-01-01, temperature, humidity).
GOLDEN_BATCHES = [
    [("12:00:05", 42, 50), ("12:00:35", 44, 70)],
    [("12:02:00", 35, 50)],
    [("12:02:10", 35, 50)],
    [("12:00:10", 26, 20), ("12:01:45", 21, 50)],
    [("12:05:00", 35, 50)],
]
A = {("11:59:30", "steam"), ("11:59:30", "arid"), ("12:00:00", "steam"), ("12:00:00", "arid"), ("12:00:30", "steam")}
B = {("11:59:30", "arid"), ("12:00:30", "steam"), ("12:01:00", "cool")}
EXPECTED = {
    "complete": [A, A, A, B, B],
    "update": [A, set(), set(), {("12:01:00", "cool")}, set()],
    "append": [set(), set(), A, {("12:01:00", "cool")}, set()],
}


def _stage(spark, folder: TopicFolder, batches, first_batch: int = 0):
    """One file per batch, written in order so file times increase; the broker's clock shows the latest reading so far."""
    offset, broker = 0, ""
    for i, batch in enumerate(batches, start=first_batch):
        values = [reading_json(1, f"2024-01-01 {t}", temp, hum) for t, temp, hum in batch]
        broker = max(broker, *(t for t, _, _ in batch))
        df = records(spark, values, start=dt.datetime.fromisoformat(f"2024-01-01 {broker}+00:00"))
        df = df.withColumn("offset", F.col("offset") + offset).coalesce(1)
        folder.mirror_batch(df, i)
        offset += len(values)
        time.sleep(1.1)


def _fresh(tmp_path, name):
    path = tmp_path / name
    assert not path.exists()
    return str(path)


@pytest.mark.parametrize("mode", ["complete", "update", "append"])
def test_output_modes_golden(spark, tmp_path, mode):
    source = TopicFolder(_fresh(tmp_path, "source"))
    _stage(spark, source, GOLDEN_BATCHES)
    job = WindowedAlertJob(
        rules_text=rules(spark, BASIC_RULES),
        alert_topics=TopicFolder(_fresh(tmp_path, "topics")),
        output_root=_fresh(tmp_path, "batches"),
        checkpoint=_fresh(tmp_path, "checkpoint"),
        output_mode=mode,
        available_now=True,
    )
    run_to_end(job.start(source.read_stream(spark, READINGS_TOPIC, max_files_per_trigger=1)))
    log = job.log.all(spark)
    got = [set() for _ in GOLDEN_BATCHES]
    for r in log.collect():
        if r.batch < len(got):
            got[r.batch].add((r.window_start.strftime("%H:%M:%S"), r.code))
    assert got == EXPECTED[mode]
    # Every emitted alert reached the alert topic as one keyed JSON record.
    topic_rows = job.alert_topics.read(spark).count()
    assert topic_rows == log.count()


def test_restart_resumes_without_double_counting(spark, tmp_path):
    source = TopicFolder(_fresh(tmp_path, "source"))
    job = WindowedAlertJob(
        rules_text=rules(spark, BASIC_RULES),
        alert_topics=TopicFolder(_fresh(tmp_path, "topics")),
        output_root=_fresh(tmp_path, "batches"),
        checkpoint=_fresh(tmp_path, "checkpoint"),
        available_now=True,
    )
    _stage(spark, source, GOLDEN_BATCHES[:2])
    run_to_end(job.start(source.read_stream(spark, READINGS_TOPIC)))
    _stage(spark, source, GOLDEN_BATCHES[2:], first_batch=2)
    run_to_end(job.start(source.read_stream(spark, READINGS_TOPIC)))
    first = multiset(job.final_alerts(spark).select("window_start", "rule_id", "metric", "t_avg", "h_avg").collect())
    # A restart with no new input changes nothing.
    run_to_end(job.start(source.read_stream(spark, READINGS_TOPIC)))
    again = multiset(job.final_alerts(spark).select("window_start", "rule_id", "metric", "t_avg", "h_avg").collect())
    whole = source.read(spark, READINGS_TOPIC)
    batch = rule_alerts(window_averages(usable_readings(whole)), rules(spark, BASIC_RULES))
    expected = multiset(batch.select("window_start", "rule_id", "metric", "t_avg", "h_avg").collect())
    assert first == expected == again
    assert len(first) > 0


def test_upserts_do_not_depend_on_the_split(spark, tmp_path):
    source = TopicFolder(_fresh(tmp_path, "source"))
    _stage(spark, source, GOLDEN_BATCHES)
    job = WindowStatsUpsertJob(_fresh(tmp_path, "table"), _fresh(tmp_path, "checkpoint"), available_now=True)
    run_to_end(job.start(source.read_stream(spark, READINGS_TOPIC, max_files_per_trigger=2)))
    whole = window_averages(usable_readings(source.read(spark, READINGS_TOPIC)))
    assert multiset(job.averages(spark).collect()) == multiset(whole.collect())
    # Nothing is dropped for lateness: the 12:00:10 reading of batch 3 counts.
    row = job.averages(spark).where(F.col("window_start") == dt.datetime(2024, 1, 1, 12, 0)).first()
    assert row.t_avg == pytest.approx((42 + 44 + 26) / 3)


def test_alert_state_upsert_matches_batch(spark, tmp_path, data_root):
    from roomsense.operators.alert_topics import current_alert_parts, current_alert_table, parse_window_alerts
    from roomsense.plans.inputs import alert_records

    tables = os.path.join(data_root, "sf0.001")
    rows = alert_records(spark, tables, "bldg.window-alerts")
    source = TopicFolder(_fresh(tmp_path, "source"))
    source.mirror_batch(rows.repartition(4), 0)
    job = AlertStateUpsertJob(_fresh(tmp_path, "table"), _fresh(tmp_path, "checkpoint"), available_now=True)
    run_to_end(job.start(source.read_stream(spark, "bldg.window-alerts", max_files_per_trigger=1)))
    expected = current_alert_table(current_alert_parts(parse_window_alerts(rows, keep=("broker_time",))))
    assert multiset(job.current(spark).collect()) == multiset(expected.collect())


def test_day_table_replays_and_keeps_other_days(spark, tmp_path):
    table = DayTable(_fresh(tmp_path, "table"), ("k",), lambda: [F.sum("n").alias("n")], lambda: F.col("k").cast("date"))
    batch0 = spark.createDataFrame([("2024-01-01", 1), ("2024-01-02", 2)], "k string, n long")
    batch1 = spark.createDataFrame([("2024-01-01", 5), ("2024-01-03", 4)], "k string, n long")
    table.merge(batch0, 0)
    before = table.days(spark)
    for _ in range(3):
        table.merge(batch1, 1)
    assert sorted((r.k, r.n) for r in table.read(spark).collect()) == [("2024-01-01", 6), ("2024-01-02", 2), ("2024-01-03", 4)]
    after = table.days(spark)
    assert after["2024-01-02"] == before["2024-01-02"] and after["2024-01-01"] != before["2024-01-01"]


def test_topic_folder_retry_writes_once(spark, tmp_path):
    folder = TopicFolder(_fresh(tmp_path, "topics"))
    rows = spark.createDataFrame([(b"k", b"v"), (None, b"w"), (None, None)], "key binary, value binary")
    folder.write_batch(rows, 0, topic="alerts")
    folder.write_batch(rows, 0, topic="alerts")
    back = folder.read(spark, "alerts").select("key", "value", "topic").collect()
    assert multiset(back) == multiset([(b"k", b"v", "alerts"), (None, b"w", "alerts"), (None, None, "alerts")])
    folder.write_batch(rows, 1, topic="alerts")
    stream = folder.read_stream(spark, "alerts").writeStream.format("memory").queryName("retried").trigger(availableNow=True)
    stream.option("checkpointLocation", _fresh(tmp_path, "checkpoint")).start().awaitTermination()
    assert spark.table("retried").count() == folder.read(spark, "alerts").count() == 6


@pytest.mark.parametrize("mode", ["complete", "update", "append"])
def test_large_rule_tables_match_in_streams(spark, tmp_path, mode):
    source = TopicFolder(_fresh(tmp_path, "source"))
    _stage(spark, source, [[("12:00:05", 42, 50), ("12:00:35", 44, 70)], [("12:05:00", 35, 50)]])
    bands = rule_bands(rules(spark, BASIC_RULES))
    averages = window_averages(usable_readings(source.read_stream(spark, READINGS_TOPIC)).withWatermark("event_time", "10 seconds"))
    matched = match_bands(averages, bands, max_broadcast_bands=-1).select("window_start", "rule_id", "value")
    stream = matched.writeStream.outputMode(mode).trigger(availableNow=True).option("checkpointLocation", _fresh(tmp_path, "checkpoint"))
    got = []
    stream.foreachBatch(lambda df, _: got.extend(df.collect())).start().awaitTermination()
    batch = match_bands(window_averages(usable_readings(source.read(spark, READINGS_TOPIC))), bands)
    assert multiset(got) == multiset(batch.select("window_start", "rule_id", "value").collect()) and len(got) == 6


def test_route_writes_each_row_to_its_topic(spark, tmp_path):
    folder = TopicFolder(_fresh(tmp_path, "topics"))
    rows = spark.createDataFrame(
        [("t1", None, b"a"), ("t2", None, b"b"), ("t1", b"k", b"c")], "topic string, key binary, value binary"
    )
    folder.write_batch(rows, 0)
    assert sorted(n for n in os.listdir(folder.root) if not n.startswith(("_", "."))) == ["topic=t1", "topic=t2"]
    assert folder.read(spark, "t1").count() == 2 and folder.read(spark, "t2").count() == 1


def test_stream_dedup_equals_batch(spark, tmp_path, data_root):
    from roomsense.operators.records import readings_dedup
    from roomsense.plans.inputs import sensor_records
    from roomsense.streaming.dedup import DedupJob

    rows = sensor_records(spark, os.path.join(data_root, "sf0.001"), topic=None)
    source = TopicFolder(_fresh(tmp_path, "source"))
    source.mirror_batch(rows.repartition(5), 0)
    job = DedupJob(_fresh(tmp_path, "parts"), _fresh(tmp_path, "checkpoint"), available_now=True)
    run_to_end(job.start(source.read_stream(spark, max_files_per_trigger=1)))
    assert len(job.log.batch_ids(spark)) > 1
    assert multiset(job.deliveries(spark).collect()) == multiset(readings_dedup(rows).collect())


def test_complete_mode_log_keeps_recent_batches(spark, tmp_path):
    source = TopicFolder(_fresh(tmp_path, "source"))
    _stage(spark, source, GOLDEN_BATCHES)
    job = WindowedAlertJob(
        rules_text=rules(spark, BASIC_RULES),
        alert_topics=TopicFolder(_fresh(tmp_path, "topics")),
        output_root=_fresh(tmp_path, "batches"),
        checkpoint=_fresh(tmp_path, "checkpoint"),
        available_now=True,
        retain_batches=2,
    )
    run_to_end(job.start(source.read_stream(spark, READINGS_TOPIC, max_files_per_trigger=1)))
    assert job.log.batch_ids(spark) == [3, 4]
    final = {(r.window_start.strftime("%H:%M:%S"), r.code) for r in job.final_alerts(spark).collect()}
    assert final == B


@pytest.mark.parametrize("mode", ["update", "append"])
def test_fast_sensor_clock_drops_no_reading_in_time(spark, tmp_path, mode):
    source = TopicFolder(_fresh(tmp_path, "source"))
    batches = [("12:00:05", "12:00:05", 42), ("12:00:06", "12:10:06", 20), ("12:00:08", "12:00:07", 46), ("12:20:00", "12:20:00", 20), ("12:20:01", "12:20:01", 20)]
    for i, (broker, event, temperature) in enumerate(batches):
        start = dt.datetime.fromisoformat(f"2024-01-01 {broker}+00:00")
        source.mirror_batch(records(spark, [reading_json(1, f"2024-01-01 {event}", temperature, 50)], start=start).coalesce(1), i)
        time.sleep(1.1)
    job = WindowedAlertJob(
        rules_text=rules(spark, BASIC_RULES),
        alert_topics=TopicFolder(_fresh(tmp_path, "topics")),
        output_root=_fresh(tmp_path, "batches"),
        checkpoint=_fresh(tmp_path, "checkpoint"),
        output_mode=mode,
        available_now=True,
    )
    run_to_end(job.start(source.read_stream(spark, READINGS_TOPIC, max_files_per_trigger=1)))
    averages = {r.window_start.strftime("%H:%M:%S"): r.t_avg for r in job.final_alerts(spark).where("code = 'steam'").collect()}
    assert averages == {"11:59:30": 44.0, "12:00:00": 44.0}


def test_alert_reader_continues_where_it_stopped(spark, tmp_path):
    topics, out, checkpoint = TopicFolder(_fresh(tmp_path, "topics")), _fresh(tmp_path, "read"), _fresh(tmp_path, "checkpoint")
    seen = []
    for i, value in enumerate(['{"building_id": 3, "alert": "a"}', "no object", '{"building_id": 4, "alert": "b"}']):
        topics.mirror_batch(records(spark, [value], topic=TEMPERATURE_ALERTS_TOPIC), i)
        job = AlertReaderJob(out, checkpoint, available_now=True)
        run_to_end(job.start(topics.read_stream(spark, TEMPERATURE_ALERTS_TOPIC)))
        seen.append((value, i != 1))
        assert sorted((r.value_text, r.decodable) for r in job.alerts(spark).collect()) == sorted(seen)


def test_late_readings_are_counted_on_a_running_stream(spark, tmp_path):
    source = TopicFolder(_fresh(tmp_path, "source"))
    _stage(spark, source, GOLDEN_BATCHES)
    job = LateDataJob(_fresh(tmp_path, "counts"), _fresh(tmp_path, "checkpoint"), available_now=True)
    run_to_end(job.start(source.read_stream(spark, READINGS_TOPIC, max_files_per_trigger=1)))
    # The 12:00:10 reading arrives after 12:02:10, when both of its windows are closed.
    lost = job.dropped(spark, source.read(spark, READINGS_TOPIC)).collect()
    got = {(r.window_start.strftime("%H:%M:%S"), r.readings, r.counted, r.dropped) for r in lost}
    assert got == {("11:59:30", 2, 1, 1), ("12:00:00", 3, 2, 1)}
    # Windows whose readings lie in several parts of the topic get the same counts.
    for part in range(len(GOLDEN_BATCHES)):
        job.count_part(source.read(spark, READINGS_TOPIC).where(F.col("batch") == part), part)
    assert sorted(job.dropped(spark).collect()) == sorted(lost)


def test_writers_of_one_topic_keep_each_others_records(spark, tmp_path):
    target = TopicFolder(_fresh(tmp_path, "target"))
    expected = []
    for checkpoint, value in (("one", "a"), ("two", "b"), ("two", "b"), ("three", "b")):
        source = TopicFolder(str(tmp_path / f"source-{value}"))
        if not os.path.exists(source.root):
            source.mirror_batch(records(spark, [value]), 0)
        run_to_end(TopicRelayJob(target, "all", str(tmp_path / checkpoint), available_now=True).start(source.read_stream(spark, READINGS_TOPIC)))
        # A restart from its checkpoint adds nothing; a new checkpoint adds its records once more.
        expected = ["a", "b", "b"][: {"one": 1, "two": 2, "three": 3}[checkpoint]]
        rows = target.read(spark, "all").collect()
        assert sorted(bytes(r.value).decode() for r in rows) == expected
    assert len({(r.partition, r.offset) for r in rows}) == 3
