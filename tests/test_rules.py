"""Rule bounds, bands and matching window averages against them."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import BASIC_RULES, multiset, rules
from roomsense.operators import rules as rl

W = dt.datetime(2024, 1, 1, 12, 0)


def _stats(spark, pairs):
    rows = [(W + dt.timedelta(minutes=i), W + dt.timedelta(minutes=i + 1), t, h) for i, (t, h) in enumerate(pairs)]
    return spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, t_avg double, h_avg double")


TWIN = (40, "48", "53", "33", "36", "twin", "both bands fire at once")
EDGE_CASES = [
    # t_avg, h_avg, extra rules, codes fired
    (35.0, 50.0, [], []),
    (41.0, 64.0, [], []),
    (27.0, 36.0, [], []),
    (70.0, 90.0, [], []),
    (43.5, 2.0, [], ["steam"]),
    (26.5, 35.5, [], ["arid", "cool"]),
    (41.75, 64.5, [], ["arid", "steam", "steam"]),
    (None, 70.0, [], ["steam"]),
    (-999.0, -999.0, [], []),
    (35.0, 50.0, [TWIN], ["twin", "twin"]),
    (-500.0, 50.0, [(50, "90", "90", "-999", "-450", "frost", "minus 999 is a number")], ["frost"]),
]


def test_rule_edge_cases(spark):
    for t, h, extra, codes in EDGE_CASES:
        alerts = rl.rule_alerts(_stats(spark, [(t, h)]), rules(spark, BASIC_RULES + extra))
        assert sorted(r.code for r in alerts.collect()) == sorted(codes), (t, h, extra)


def test_dirty_rule_bounds(spark):
    table = rules(
        spark,
        [
            (20, " 30 ", "40", "-999", "-999", "220", "padded"),
            (22, "-999", "-999", "1e1", "1.6E1", "222", "exponent"),
            (23, "", "20", "-999", "-999", "223", "empty"),
            (24, None, None, "-999", "-999", "224", "null"),
            (25, "n/a", "100", "-999", "-999", "225", "text"),
            (37, "-999", "-999", "+38", "300", "237", "plus"),
            (38, "0,5", "30", "-999", "-999", "238", "comma"),
            (39, "-999", "-999", "NaN", "300", "239", "nan"),
            (40, "-999", "-999", "-Infinity", "10", "240", "minus infinity"),
            (19, "90", "60", "-999", "-999", "219", "inverted"),
            (18, "50", "50", "-999", "-999", "218", "equal"),
        ],
    )
    bands = {(r.rule_id, r.metric): (r.lo, r.hi) for r in rl.rule_bands(table).collect()}
    assert bands == {
        (20, "humidity"): (30.0, 40.0),
        (22, "temperature"): (10.0, 16.0),
        (37, "temperature"): (38.0, 300.0),
        (40, "temperature"): (float("-inf"), 10.0),
    }
    checks = {r.id: r for r in rl.rule_table_validation(table).collect()}
    assert checks[23].unreadable_bounds == 1
    assert checks[24].unreadable_bounds == 2
    assert checks[25].unreadable_bounds == 1
    assert checks[38].unreadable_bounds == 1
    assert checks[39].unreadable_bounds == 0 and not checks[39].temperature_live
    assert checks[20].humidity_live and not checks[20].temperature_live


def test_repeated_rules(spark):
    table = rules(
        spark,
        [
            (11, "0", "30", "-999", "-999", "211", "Air too dry"),
            (26, "0", "30", "-999", "-999", "211", "Air too dry"),
            (27, "0", "30.0", "-999", "-999", "211", "Air too dry"),
            (14, "-999", "-999", "38", "300", "214", "Hot"),
            (28, "-999", "-999", "38", "300", "0214", "Hot"),
            (31, None, None, "40", "300", None, None),
            (32, None, None, "40", "300", None, None),
        ],
    )
    dup = {r.id: r.duplicate_of for r in rl.rule_table_validation(table).collect()}
    assert dup == {11: 26, 26: 11, 27: 11, 14: None, 28: None, 31: 32, 32: 31}
    # Repeated rules still fire separately.
    fired = rl.rule_alerts(_stats(spark, [(35.0, 10.0)]), table).collect()
    assert sorted(r.rule_id for r in fired) == [11, 26, 27]


def _two_filter_union(stats, rules_df):
    typed = rl.typed_bounds(rules_df)
    hot = stats.join(
        F.broadcast(typed),
        (F.col("t_avg") > F.col("temperature_min")) & (F.col("t_avg") < F.col("temperature_max"))
        & ~F.isnan("temperature_min") & ~F.isnan("temperature_max"),
    )
    wet = stats.join(
        F.broadcast(typed),
        (F.col("h_avg") > F.col("humidity_min")) & (F.col("h_avg") < F.col("humidity_max"))
        & ~F.isnan("humidity_min") & ~F.isnan("humidity_max"),
    )
    return hot.unionByName(wet).select("window_start", "rule_id")


bound_text = st.one_of(
    st.integers(-50, 120).map(str),
    st.sampled_from(["-999", "NaN", "", "n/a", " 40 ", "1e1", "-Infinity"]),
    st.none(),
)
rule_rows = st.lists(st.tuples(bound_text, bound_text, bound_text, bound_text), min_size=1, max_size=8)
stat_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.floats(-60, 130)), st.one_of(st.none(), st.floats(-10, 110))),
    min_size=1,
    max_size=12,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rule_rows, stat_rows)
def test_band_join_equals_two_filter_union(spark, bounds, averages):
    table = rules(spark, [(i, *b, str(100 + i), f"rule {i}") for i, b in enumerate(bounds)])
    stats = _stats(spark, averages)
    joined = rl.band_join(stats, table).select("window_start", "rule_id")
    assert multiset(joined.collect()) == multiset(_two_filter_union(stats, table).collect())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rule_rows, stat_rows)
def test_shuffled_range_join_equals_broadcast(spark, bounds, averages):
    table = rules(spark, [(i, *b, str(100 + i), f"rule {i}") for i, b in enumerate(bounds)])
    bands = rl.rule_bands(table)
    stats = _stats(spark, averages)
    broadcast = rl.match_bands(stats, bands).select("window_start", "rule_id", "metric")
    shuffled = rl.match_bands(stats, bands, max_broadcast_bands=-1, range_join_buckets=7)
    shuffled = shuffled.select("window_start", "rule_id", "metric")
    assert Counter(map(tuple, broadcast.collect())) == Counter(map(tuple, shuffled.collect()))


def test_cross_pairs_every_window_with_every_rule(spark):
    stats = _stats(spark, [(35.0, 50.0), (None, None), (41.0, 10.0)])
    crossed = rl.stats_cross_rules(stats, rules(spark, BASIC_RULES))
    assert crossed.count() == 9
    assert crossed.where(F.col("temperature_min") == -40).count() == 3


def test_union_keeps_duplicates(spark):
    table = rules(spark, BASIC_RULES + [TWIN])
    matches = rl.union_matches(_stats(spark, [(35.0, 50.0)]), table).collect()
    assert len(matches) == 2 and matches[0] == matches[1]
    projected = rl.alert_projection(rl.union_matches(_stats(spark, [(35.0, 50.0)]), table))
    assert projected.columns == ["window_start", "window_end", "t_avg", "h_avg", "code", "message"]
