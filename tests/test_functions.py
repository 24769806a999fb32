"""Column expressions: text decoding, reading parse, event time, bounds, alert texts."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from roomsense.functions.numbers import bound_value, strictly_inside, usable_band
from roomsense.functions.readings import CORRUPT_FIELD, parse_reading, reading_is_object
from roomsense.functions.text import is_json_object, utf8_text
from roomsense.functions.times import event_time_lenient, event_time_strict, utc_date, wire_text


def _one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


LENIENT_CASES = [
    ("2024-01-01 12:00:05", dt.datetime(2024, 1, 1, 12, 0, 5)),
    ("2024-01-01T12:00:05", dt.datetime(2024, 1, 1, 12, 0, 5)),
    ("2024-01-01 12:00:05.250", dt.datetime(2024, 1, 1, 12, 0, 5, 250000)),
    ("2024-01-01T12:00:05.123456Z", dt.datetime(2024, 1, 1, 12, 0, 5, 123456)),
    ("2024-01-01T12:00:05+02:00", dt.datetime(2024, 1, 1, 10, 0, 5)),
    ("2024-01-01T12:00:05-01:30", dt.datetime(2024, 1, 1, 13, 30, 5)),
    ("2024-01-01", dt.datetime(2024, 1, 1, 0, 0, 0)),
    ("1704110405", None),
    ("junk", None),
    ("", None),
    ("  ", None),
    (" 2024-01-01 12:00:05", None),
    ("2024-13-01 00:00:00", None),
    ("2024-02-30 00:00:00", None),
    ("2024-01-01 12:00:05.1234567", None),
    ("2024-01-01 12:00", None),
    (None, None),
]

STRICT_CASES = [
    ("2024-01-01 12:00:05", dt.datetime(2024, 1, 1, 12, 0, 5)),
    ("2024-01-01T12:00:05", None),
    ("2024-01-01 12:00:05.250", None),
    ("2024-01-01 12:00:05Z", None),
    ("2024-01-01T12:00:05+02:00", None),
    ("2024-01-01", None),
    ("1704110405", None),
    ("2024-01-01 12:00:05 ", None),
    ("2024-01-01 25:00:00", None),
]


def test_lenient_event_time(spark):
    df = _one_column(spark, [c[0] for c in LENIENT_CASES])
    got = [r[0] for r in df.select(event_time_lenient(F.col("v"))).collect()]
    assert got == [c[1] for c in LENIENT_CASES]


def test_strict_event_time(spark):
    df = _one_column(spark, [c[0] for c in STRICT_CASES])
    got = [r[0] for r in df.select(event_time_strict(F.col("v"))).collect()]
    assert got == [c[1] for c in STRICT_CASES]


def test_event_time_ignores_session_zone(spark):
    df = _one_column(spark, ["2024-01-01 12:00:05", "2024-01-01T12:00:05+02:00"])
    expected = [r[0] for r in df.select(F.unix_micros(event_time_lenient(F.col("v")))).collect()]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(F.unix_micros(event_time_lenient(F.col("v")))).collect()]
        wire = df.select(wire_text(event_time_lenient(F.col("v")))).collect()
        days = df.select(utc_date(event_time_lenient(F.col("v")))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == expected == [1704110405000000, 1704103205000000]
    assert [r[0] for r in wire] == ["2024-01-01 12:00:05", "2024-01-01 10:00:05"]
    assert [r[0] for r in days] == [dt.date(2024, 1, 1)] * 2


def test_wire_text_truncates_fractions(spark):
    df = _one_column(spark, ["2024-01-01 23:59:59.999999"])
    assert df.select(wire_text(event_time_lenient(F.col("v")))).first()[0] == "2024-01-01 23:59:59"


def test_wire_text_in_daylight_saving_gaps(spark):
    texts = ["2025-03-09 02:30:00", "2025-11-02 01:30:00.5", "1969-12-31 23:59:59.5", "2024-02-29 00:00:00"]
    df = _one_column(spark, texts)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(wire_text(event_time_lenient(F.col("v")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["2025-03-09 02:30:00", "2025-11-02 01:30:00", "1969-12-31 23:59:59", "2024-02-29 00:00:00"]


BOUND_CASES = [
    ("30", 30.0),
    (" 30 ", 30.0),
    ("+38", 38.0),
    ("-999", -999.0),
    ("1e1", 10.0),
    ("1.6E1", 16.0),
    ("36.5", 36.5),
    ("-Infinity", float("-inf")),
    ("infinity", float("inf")),
    ("inf", None),
    ("0,5", None),
    ("n/a", None),
    ("", None),
    ("   ", None),
    (None, None),
]


def test_bound_values(spark):
    df = _one_column(spark, [c[0] for c in BOUND_CASES])
    got = [r[0] for r in df.select(bound_value(F.col("v"))).collect()]
    assert got == [c[1] for c in BOUND_CASES]


def test_nan_bound_is_readable_but_matches_nothing(spark):
    row = _one_column(spark, ["NaN"]).select(
        bound_value(F.col("v")).alias("b"),
    ).select(
        F.isnan("b").alias("nan"),
        usable_band(F.col("b"), F.lit(300.0)).alias("live_low"),
        usable_band(F.lit(0.0), F.col("b")).alias("live_high"),
        strictly_inside(F.lit(50.0), F.lit(0.0), F.col("b")).alias("inside"),
    ).first()
    assert row.nan and not row.live_low and not row.live_high and not row.inside


def test_utf8_text(spark):
    # The first value is deliberately invalid UTF-8, made up for the test.
    df = spark.createDataFrame(
        [(bytearray(b"\xff\x61"),), (bytearray(b""),), (None,), (bytearray("Kotłownia".encode()),)], "v binary"
    )
    assert [r[0] for r in df.select(utf8_text(F.col("v"))).collect()] == [None, "", None, "Kotłownia"]


# Payloads made up for the test, broken ones included on purpose.
PAYLOAD_CASES = [
    # text, (sensor_id, timestamp, temperature, humidity), object, corrupt
    ('{"sensor_id": 3, "timestamp": "2024-01-01 12:00:05", "temperature": 42, "humidity": 50}',
     (3, "2024-01-01 12:00:05", 42, 50), True, False),
    ('{"sensor_id": 3, "timestamp": "t", "temperature": 41.5, "humidity": 50}', (3, "t", None, 50), True, True),
    ('{"sensor_id": 3, "temperature": 41.0, "humidity": "48"}', (3, None, None, None), True, True),
    ('{"sensor_id": 3, "timestamp": 1704110405, "extra": [1, 2]}', (3, "1704110405", None, None), True, False),
    ('{"Sensor_ID": 3, "temperature": null}', (None, None, None, None), True, False),
    ('{"sensor_id": 3000000000}', (None, None, None, None), True, True),
    ('{"sensor_id": 7, "timest', (None, None, None, None), False, True),
    ('[{"sensor_id": 3}]', (None, None, None, None), False, True),
    ("PING", (None, None, None, None), False, True),
    ("", (None, None, None, None), False, True),
    ("null", (None, None, None, None), False, True),
    ("{}", (None, None, None, None), True, False),
]


def test_reading_payloads(spark):
    df = _one_column(spark, [c[0] for c in PAYLOAD_CASES])
    parsed = df.withColumn("p", parse_reading(F.col("v")))
    obj = reading_is_object(F.col("v"), F.col("p"))
    rows = parsed.select(
        "p.sensor_id", "p.timestamp", "p.temperature", "p.humidity", obj.alias("obj"),
        (~obj | F.col(f"p.{CORRUPT_FIELD}").isNotNull()).alias("corrupt"),
    ).collect()
    for row, (_, fields, is_obj, corrupt) in zip(rows, PAYLOAD_CASES):
        assert row.obj == is_obj
        assert row.corrupt == corrupt
        if is_obj:
            assert tuple(row)[:4] == fields


def test_json_object_without_parse(spark):
    df = _one_column(spark, ['{"a": 1}', "[1]", '"s"', "{", None])
    assert [r[0] for r in df.select(is_json_object(F.col("v"))).collect()] == [True, False, False, False, False]


@pytest.mark.parametrize("text,expected", [("0214", "0214"), (" 211 ", " 211 ")])
def test_codes_stay_text(spark, text, expected):
    from roomsense.sources.rules import typed_rules
    from helpers import rules

    df = typed_rules(rules(spark, [(1, "0", "40", "-999", "-999", text, "m")]))
    assert df.first().code == expected
