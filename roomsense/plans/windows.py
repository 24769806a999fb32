"""Window and rule-matching queries over a tables folder.

The readings topic is averaged over sliding event-time windows (one minute
every 30 seconds unless stated) and the averages are matched against the
rule table. Each function takes ``(spark, tables_dir)``; the ``*_SQL``
constants state the same results in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsense.operators import rules as rl
from roomsense.operators import windows as win
from roomsense.plans.inputs import live_readings, rules_text
from roomsense.plans.sql import READINGS_CTE, RULE_BANDS_CTE, rule_alerts_sql, stats_cte
from roomsense.sources.rules import show_rules, typed_rules

HOUR = 3600
HALF_HOUR = 1800


def _stats(spark: SparkSession, tables_dir: str, strict_time: bool = False) -> DataFrame:
    return win.window_averages(live_readings(spark, tables_dir, strict_time))


def sliding_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live reading paired with each one-minute window that contains it."""
    return win.sliding_windows(live_readings(spark, tables_dir))


SLIDING_WINDOWS_SQL = READINGS_CTE + stats_cte() + """
SELECT partition, "offset", event_time, make_timestamp(w_us) AS window_start,
       make_timestamp(w_us + 60000000) AS window_end
FROM window_pairs
"""


def window_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled one-minute averages sliding every 30 seconds."""
    return _stats(spark, tables_dir)


WINDOW_AVERAGES_SQL = READINGS_CTE + stats_cte() + """
SELECT window_start, window_end, t_avg, h_avg FROM stats
"""


def per_sensor_window_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute sliding averages per sensor, with the reading count."""
    return win.window_averages(live_readings(spark, tables_dir), by=("sensor_id",), with_count=True)


PER_SENSOR_WINDOW_AVERAGES_SQL = READINGS_CTE + stats_cte(by="sensor_id") + """
SELECT sensor_id, window_start, window_end, readings, t_avg, h_avg FROM stats
"""


def tumbling_window_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly non-overlapping pooled averages, with the reading count."""
    return win.window_averages(live_readings(spark, tables_dir), HOUR, HOUR, with_count=True)


TUMBLING_WINDOW_AVERAGES_SQL = READINGS_CTE + stats_cte(HOUR, HOUR) + """
SELECT window_start, window_end, readings, t_avg, h_avg FROM stats
"""


def sensor_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-minute window, the share of readings sent by the busiest sensor."""
    return win.sensor_share(live_readings(spark, tables_dir))


SENSOR_SHARE_SQL = READINGS_CTE + stats_cte() + """,
per_sensor AS (SELECT w_us, sensor_id, count(*) AS n FROM window_pairs GROUP BY ALL)
SELECT make_timestamp(w_us) AS window_start, make_timestamp(w_us + 60000000) AS window_end,
       sum(n) AS readings, count(*) AS sensors, max(n) / sum(n) AS busiest_share
FROM per_sensor GROUP BY w_us
"""


def window_rule_alerts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which one-minute windows were too hot, cold, dry or wet, over the whole table."""
    return rl.rule_alerts(_stats(spark, tables_dir), rules_text(spark, tables_dir))


WINDOW_RULE_ALERTS_BATCH_SQL = rule_alerts_sql()


def hourly_window_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule alerts over one-hour windows sliding by 30 minutes."""
    stats = win.window_averages(live_readings(spark, tables_dir), HOUR, HALF_HOUR)
    return rl.rule_alerts(stats, rules_text(spark, tables_dir))


HOURLY_WINDOW_ALERTS_SQL = rule_alerts_sql(HOUR, HALF_HOUR)


def per_sensor_windowed_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule alerts on each sensor's one-minute sliding averages."""
    stats = win.window_averages(live_readings(spark, tables_dir), by=("sensor_id",))
    return rl.rule_alerts(stats, rules_text(spark, tables_dir), by=("sensor_id",))


PER_SENSOR_WINDOWED_ALERTS_SQL = rule_alerts_sql(by="sensor_id")


def band_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window averages matched against the live bands in one range join."""
    return rl.band_join(_stats(spark, tables_dir), rules_text(spark, tables_dir))


BAND_JOIN_SQL = READINGS_CTE + stats_cte() + ",\n" + RULE_BANDS_CTE + """
SELECT s.window_start, s.window_end, b.rule_id, b.metric,
       CASE WHEN b.metric = 'temperature' THEN s.t_avg ELSE s.h_avg END AS value, b.lo, b.hi, b.code, b.message
FROM stats s JOIN live_bands b
  ON (CASE WHEN b.metric = 'temperature' THEN s.t_avg ELSE s.h_avg END) > b.lo
 AND (CASE WHEN b.metric = 'temperature' THEN s.t_avg ELSE s.h_avg END) < b.hi
"""


def temperature_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose average temperature lies strictly inside a rule's band."""
    return rl.single_band(_stats(spark, tables_dir), rules_text(spark, tables_dir), rl.TEMPERATURE)


TEMPERATURE_BAND_SQL = READINGS_CTE + stats_cte() + ",\n" + RULE_BANDS_CTE + """
SELECT s.window_start, s.window_end, b.rule_id, s.t_avg, s.h_avg, b.code, b.message
FROM stats s JOIN live_bands b ON b.metric = 'temperature' AND s.t_avg > b.lo AND s.t_avg < b.hi
"""


def humidity_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose average humidity lies strictly inside a rule's band."""
    return rl.single_band(_stats(spark, tables_dir), rules_text(spark, tables_dir), rl.HUMIDITY)


HUMIDITY_BAND_SQL = READINGS_CTE + stats_cte() + ",\n" + RULE_BANDS_CTE + """
SELECT s.window_start, s.window_end, b.rule_id, s.t_avg, s.h_avg, b.code, b.message
FROM stats s JOIN live_bands b ON b.metric = 'humidity' AND s.h_avg > b.lo AND s.h_avg < b.hi
"""


def union_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature and humidity band matches as one multiset, with the rule bounds."""
    return rl.union_matches(_stats(spark, tables_dir), rules_text(spark, tables_dir))


UNION_MATCHES_SQL = READINGS_CTE + stats_cte() + ",\n" + RULE_BANDS_CTE + """
SELECT s.window_start, s.window_end, s.t_avg, s.h_avg, b.rule_id, b.humidity_min, b.humidity_max,
       b.temperature_min, b.temperature_max, b.code, b.message
FROM stats s JOIN live_bands b
  ON (CASE WHEN b.metric = 'temperature' THEN s.t_avg ELSE s.h_avg END) > b.lo
 AND (CASE WHEN b.metric = 'temperature' THEN s.t_avg ELSE s.h_avg END) < b.hi
"""


def alert_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band matches reduced to the alert shape."""
    return rl.alert_projection(union_matches(spark, tables_dir))


ALERT_PROJECTION_SQL = READINGS_CTE + stats_cte() + ",\n" + RULE_BANDS_CTE + """
SELECT s.window_start, s.window_end, s.t_avg, s.h_avg, b.code, b.message
FROM stats s JOIN live_bands b
  ON (CASE WHEN b.metric = 'temperature' THEN s.t_avg ELSE s.h_avg END) > b.lo
 AND (CASE WHEN b.metric = 'temperature' THEN s.t_avg ELSE s.h_avg END) < b.hi
"""


def stats_cross_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window's averages paired with every rule, bounds as doubles."""
    return rl.stats_cross_rules(_stats(spark, tables_dir), rules_text(spark, tables_dir))


STATS_CROSS_RULES_SQL = READINGS_CTE + stats_cte() + ",\n" + RULE_BANDS_CTE + """
SELECT s.window_start, s.t_avg, s.h_avg, r.rule_id, r.humidity_min, r.humidity_max,
       r.temperature_min, r.temperature_max, r.code, r.message
FROM stats s, rule_values r
"""


def rules_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule table with typed columns; also printed untruncated."""
    typed = typed_rules(rules_text(spark, tables_dir))
    show_rules(typed)
    return typed


RULES_CSV_SCAN_SQL = "WITH " + RULE_BANDS_CTE + """
SELECT rule_id AS id, humidity_min, humidity_max, temperature_min, temperature_max, code, message FROM rule_values
"""


def rule_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule's four bound texts with their double values."""
    return rl.rule_bounds(rules_text(spark, tables_dir))


RULE_BOUNDS_SQL = r"""
WITH cells AS (
  SELECT id, 'humidity_min' AS bound, humidity_min AS bound_text FROM alert_rules
  UNION ALL SELECT id, 'humidity_max', humidity_max FROM alert_rules
  UNION ALL SELECT id, 'temperature_min', temperature_min FROM alert_rules
  UNION ALL SELECT id, 'temperature_max', temperature_max FROM alert_rules),
valued AS (
  SELECT *, CASE WHEN regexp_full_match(trim(bound_text), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:-?infinity|nan)')
                 THEN try_cast(trim(bound_text) AS DOUBLE) END AS bound_value
  FROM cells)
SELECT id, bound, bound_text, bound_value, bound_value IS NOT NULL AS readable FROM valued
"""


def rule_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live bands of the rule table, one per rule and metric."""
    return rl.rule_bands(rules_text(spark, tables_dir))


RULE_BANDS_SQL = "WITH " + RULE_BANDS_CTE + """
SELECT rule_id, metric, lo, hi, code, message FROM live_bands
"""


def rule_table_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: unreadable bounds, live bands and the rule it repeats."""
    return rl.rule_table_validation(rules_text(spark, tables_dir))


RULE_TABLE_VALIDATION_SQL = "WITH " + RULE_BANDS_CTE + """
SELECT r.rule_id AS id,
       ((r.humidity_min IS NULL)::INT + (r.humidity_max IS NULL)::INT
        + (r.temperature_min IS NULL)::INT + (r.temperature_max IS NULL)::INT) AS unreadable_bounds,
       coalesce(r.humidity_min IS NOT NULL AND r.humidity_max IS NOT NULL AND NOT isnan(r.humidity_min)
                AND NOT isnan(r.humidity_max) AND r.humidity_min < r.humidity_max, false) AS humidity_live,
       coalesce(r.temperature_min IS NOT NULL AND r.temperature_max IS NOT NULL AND NOT isnan(r.temperature_min)
                AND NOT isnan(r.temperature_max) AND r.temperature_min < r.temperature_max, false) AS temperature_live,
       (SELECT min(o.rule_id) FROM rule_values o
         WHERE o.rule_id <> r.rule_id
           AND o.humidity_min IS NOT DISTINCT FROM r.humidity_min AND o.humidity_max IS NOT DISTINCT FROM r.humidity_max
           AND o.temperature_min IS NOT DISTINCT FROM r.temperature_min
           AND o.temperature_max IS NOT DISTINCT FROM r.temperature_max
           AND o.code IS NOT DISTINCT FROM r.code AND o.message IS NOT DISTINCT FROM r.message) AS duplicate_of
FROM rule_values r
"""
