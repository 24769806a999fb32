"""Alerts changed by late readings and by other rules, on cases worked out by hand."""

from __future__ import annotations

import datetime as dt

from helpers import rules
from roomsense.operators.alert_changes import late_alert_changes, rule_change_preview

T = dt.datetime(2024, 1, 1, 12)


def at(seconds):
    return T + dt.timedelta(seconds=seconds)


def test_late_readings_add_and_withdraw_alerts(spark):
    rows = [
        (at(1), at(2), 30, 50),
        (at(2), at(70), 60, None),  # ten seconds after the window's end is late
        (at(61), at(62), 45, 50),
        (at(62), at(500), 15, 40),
        (at(121), at(900), 50, None),  # nothing was on time
        (at(181), at(249), 50, None),  # just in time
        (None, at(1), 90, 90),
        (at(241), None, None, 50),
    ]
    readings = spark.createDataFrame(rows, "event_time timestamp, broker_time timestamp, temperature int, humidity int")
    table = rules(spark, [(1, "0", "0", "40", "70", "hot", None), (2, "49", "51", "0", "0", None, "mild")])
    got = late_alert_changes(readings, table, slide_seconds=60)
    assert {tuple(r) for r in got.collect()} == {
        (at(0), 1, "temperature", "missed", 30.0, 45.0, 1, "hot"),
        (at(60), 1, "temperature", "withdrawn", 45.0, 30.0, 1, "hot"),
        (at(60), 2, "humidity", "withdrawn", 50.0, 45.0, 1, None),
        (at(120), 1, "temperature", "missed", None, 50.0, 1, "hot"),
        (at(240), 2, "humidity", "missed", None, 50.0, 1, None),
    }


def test_preview_counts_windows_gained_and_lost(spark):
    stats = spark.createDataFrame([(at(60 * i), at(60 * i + 60), 40.0 + i, None) for i in range(5)], "window_start timestamp, window_end timestamp, t_avg double, h_avg double")
    now = rules(spark, [(1, "0", "0", "40", "43", "a", None), (2, "0", "0", "0", "100", "b", None), (3, "0", "0", "0", "0", "c", None)])
    then = rules(spark, [(1, "0", "0", "41", "99", "z", None), (3, "0", "0", "0", "0", "c", None), (4, "0", "0", "39", "41", "d", None)])
    silent = {(i, "humidity", 0, 0, 0, 0) for i in (1, 2, 3, 4)} | {(3, "temperature", 0, 0, 0, 0)}
    assert {tuple(r) for r in rule_change_preview(stats, now, then).collect()} == silent | {
        (1, "temperature", 2, 3, 2, 1), (2, "temperature", 5, 0, 0, 5), (4, "temperature", 0, 1, 1, 0),
    }
    assert all(r.gained == r.lost == 0 and r.windows_before == r.windows_after for r in rule_change_preview(stats, now, now).collect())
