"""Episodes, causes, audits, fire rates and unusual readings on cases worked out by hand."""

from __future__ import annotations

import datetime as dt

from helpers import rules
from roomsense.operators import incidents
from roomsense.operators.outliers import unusual_readings

T = dt.datetime(2024, 1, 1, 23, 59, 0)
ALERT = "window_start timestamp, window_end timestamp, rule_id long, metric string, t_avg double, h_avg double, code string, message string"
READING = "partition int, offset long, sensor_id int, event_time timestamp, temperature int, humidity int"


def at(seconds):
    return T + dt.timedelta(seconds=seconds)


def alerts(spark, rows):
    """Alerts from (start in seconds, rule, metric, value, code)."""
    full = [(at(s), at(s + 60), rule, metric, value, -value, code, None) for s, rule, metric, value, code in rows]
    return spark.createDataFrame(full, ALERT)


def test_episodes_join_at_midnight_and_part_at_gaps(spark):
    # Rule 1 fires without a break over midnight, once more at the second its last window ends, and again after a gap.
    rows = [(s, 1, "temperature", 40.0 + s, "a") for s in (0, 30, 60, 90, 150, 240)] + [(30, 1, "humidity", 5.0, "a"), (0, 2, "temperature", 1.0, None)]
    got = {(r.rule_id, r.metric, r.episode_start, r.episode_end, r.windows, r.lowest, r.highest, r.code) for r in incidents.alert_episodes(alerts(spark, rows)).collect()}
    assert got == {
        (1, "temperature", at(0), at(210), 5, 40.0, 190.0, "a"),
        (1, "temperature", at(240), at(300), 1, 280.0, 280.0, "a"),
        (1, "humidity", at(30), at(90), 1, -5.0, -5.0, "a"),
        (2, "temperature", at(0), at(60), 1, 1.0, 1.0, None),
    }


def test_a_rule_that_fires_in_every_window_is_one_episode(spark):
    rows = [(30 * i, 1, "temperature", float(i), "a") for i in range(3 * 2880)]
    episode = incidents.alert_episodes(alerts(spark, rows)).collect()
    assert [(r.episode_start, r.episode_end, r.windows, r.highest) for r in episode] == [(at(0), at(30 * 8639 + 60), 8640, 8639.0)]


def test_causes_are_the_sensors_that_tip_the_average(spark):
    # Averages of the first window: temperature 44 (sensors 1, 2 and null), humidity 50; sensor 5 is alone a day later.
    rows = [(0, 0, 1, at(1), 60, 50), (0, 1, 2, at(2), 36, 50), (0, 2, None, at(3), 36, None), (0, 3, 3, at(4), None, 50), (0, 4, 5, at(86401), 50, None)]
    table = rules(spark, [(1, "0", "0", "41", "55", "hot", None), (2, "40", "60", "0", "0", "mild", None)])
    causes = incidents.alert_causes(spark.createDataFrame(rows, READING), table, slide_seconds=60)
    assert {tuple(r) for r in causes.collect()} == {
        (at(0), 1, "temperature", 1, 44.0, 60.0, 36.0),
        (at(86400), 1, "temperature", 5, 50.0, 50.0, None),
    }


def test_audit_matches_null_codes_and_finds_both_sides(spark):
    fired = alerts(spark, [(0, 1, "temperature", 50.0, None), (0, 2, "temperature", 50.0, None), (30, 3, "temperature", 51.0, "0214")])
    sent = spark.createDataFrame(
        [(at(0), None, 49.0, None), (at(30), "214", 51.0, 1.0), (at(900), "x", 1.0, 2.0)], "window_start timestamp, code string, t_avg double, h_avg double"
    )
    stats = spark.createDataFrame([(at(0), 50.0, 5.0), (at(30), 51.0, None)], "window_start timestamp, t_avg double, h_avg double")
    assert {tuple(r) for r in incidents.alert_audit(fired, sent, stats).collect()} == {
        (at(0), None, "confirmed", 50.0, 5.0, 49.0, None),
        (at(30), "0214", "missing", 51.0, None, None, None),
        (at(30), "214", "unfounded", 51.0, None, 51.0, 1.0),
        (at(900), "x", "unfounded", None, None, 1.0, 2.0),
    }


def test_fire_rates_have_rows_for_dead_rules_and_quiet_days(spark):
    stats = spark.createDataFrame([(at(s),) for s in (0, 30, 60, 90, 120)], "window_start timestamp")
    fired = alerts(spark, [(0, 1, "temperature", 1.0, "a"), (0, 1, "humidity", 1.0, "a")])
    table = rules(spark, [(1, "1", "2", "1", "2", "a", None), (2, "5", "5", "x", None, None, None)])
    one, two = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert {tuple(r) for r in incidents.rule_fire_rates(stats, fired, table).collect()} == {
        (1, one, "a", 2, 1, 0.5), (1, two, "a", 3, 0, 0.0), (2, one, None, 2, 0, 0.0), (2, two, None, 3, 0, 0.0)
    }


def test_unusual_readings_interpolate_and_keep_ties(spark):
    # Sensor 1: quartiles 20 and 22, so 17 and 25 are still usual. Sensor 2: quartiles 10.75 and 13.25. Null: one value.
    temperatures = {1: [20, 20, 20, 22, 22, 22, 22, 25, 17, 26, 20, 16], 2: [10, 11, 12, 17], None: [99]}
    rows = [(0, i * 100 + j, s, None, t, None) for i, (s, ts) in enumerate(temperatures.items()) for j, t in enumerate(ts)]
    got = {(r.offset, r.metric, r.sensor_id, r.value, r.lower, r.upper) for r in unusual_readings(spark.createDataFrame(rows, READING)).collect()}
    assert got == {(9, "temperature", 1, 26, 17.0, 25.0), (11, "temperature", 1, 16, 17.0, 25.0)}
    assert {r.offset for r in unusual_readings(spark.createDataFrame(rows, READING), k=1.0).collect()} == {7, 8, 9, 11, 103}
