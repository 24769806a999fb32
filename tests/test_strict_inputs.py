"""Inputs that look right at first sight: rests after JSON objects, odd numbers, far years, repeated positions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import records
from roomsense.functions.numbers import bound_value
from roomsense.functions.readings import parse_reading, reading_is_object
from roomsense.functions.text import is_json_object
from roomsense.functions.times import wire_text
from roomsense.operators.alert_topics import parse_reading_alerts, reading_value
from roomsense.sources.topics import TopicFolder
from roomsense.streaming.windowed import WindowedAlertJob

GOOD = ['{"sensor_id":4}', ' {"a":{"b":1},"c":"}"}\n', '{}', '{"a":{"b":{"c":[1,{"d":2}]}}}', '{"a":"\\"}{"}', '{"sensor_id":"x","temperature":1}', '{"a":1,"a":2}']
BAD = [
    '{"sensor_id":4} trailing', '{"a":1}{"a":2}', '{"a":1},{"a":2}', "{'sensor_id':4}", '{"temperature":NaN}', '{"a":1}] []', '{"a":1},"x":{"b":1}',
    '[{"a":1}]', '{"a":1', "", "null", "5", '"text"', '{"a":{"b":{"c":1}}} x',
]


def test_only_complete_objects(spark):
    rows = spark.createDataFrame([(t, True) for t in GOOD] + [(t, False) for t in BAD], "t string, want boolean")
    rows = rows.select("*", is_json_object(F.col("t")).alias("plain"), reading_is_object(F.col("t"), parse_reading(F.col("t"))).alias("parsed"))
    assert [(r.t, r.plain, r.parsed) for r in rows.collect()] == [(r.t, r.want, r.want) for r in rows.collect()]


def test_exact_forms(spark):
    row = spark.sql("select '+Infinity' b, '-Infinity' c, timestamp '2300-01-01 00:00:00.999999Z' t, 'Temperature too high: 41 C\\n' alert")
    got = row.select(bound_value(F.col("b")), bound_value(F.col("c")), wire_text(F.col("t")), reading_value()).first()
    assert tuple(got) == (None, float("-inf"), "2300-01-01 00:00:00", None)
    assert spark.range(1).select(parse_reading(F.lit('{"temperature":"NaN","humidity":1.5}'), True).alias("r")).first().r.temperature is None


def test_only_string_alerts(spark):
    alerts = ['"5"', "5", "true", '"true"', '{"a":1}', "[1]", "null", '"-"', '"[x]"', '"Humidity out of range: 81%"']
    rows = parse_reading_alerts(records(spark, [f'{{"building_id":1,"alert":{a}}}' for a in alerts])).orderBy("offset").collect()
    assert [r.alert for r in rows] == ["5", None, None, "true", None, None, None, "-", "[x]", "Humidity out of range: 81%"]
    assert rows[-1].reading_value == 81.0


def test_positions_differ_between_batches(spark, tmp_path):
    folder = TopicFolder(str(tmp_path / "topics"))
    for batch in range(3):
        folder.write_batch(spark.createDataFrame([(None, b"x")], "key binary, value binary"), batch, topic="t")
    assert folder.read(spark, "t").select("partition", "offset").distinct().count() == 3


def test_old_batches_are_only_dropped_in_complete_mode():
    with pytest.raises(ValueError, match="complete"):
        WindowedAlertJob(None, None, "out", "ckpt", output_mode="append", retain_batches=1)
