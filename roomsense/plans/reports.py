"""Reports that judge readings, alerts and rules over a whole tables folder.

Each function takes ``(spark, tables_dir)``; the ``*_SQL`` constants state the same results in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsense.operators import alert_changes, incidents, last_known
from roomsense.operators.archive import archived_readings
from roomsense.operators.outliers import unusual_readings as _unusual_readings
from roomsense.operators.rules import rule_alerts
from roomsense.operators.windows import window_averages
from roomsense.plans.alerts import ALERT_STATE_UPSERT_SQL, alert_state_table
from roomsense.plans.inputs import live_readings, rules_text, sensor_records
from roomsense.plans.sql import ARCHIVE_CTE, READINGS_CTE, RULE_BANDS_CTE, rule_alerts_sql, stats_cte
from roomsense.plans.windows import WINDOW_AVERAGES_SQL, window_rule_alerts_batch


def unusual_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far from what their own sensor usually reports, to catch trouble that common limits miss."""
    return _unusual_readings(archived_readings(sensor_records(spark, tables_dir)))


UNUSUAL_READINGS_SQL = READINGS_CTE + ARCHIVE_CTE + """,
vals AS (
  SELECT partition, "offset", 'temperature' AS metric, sensor_id, event_time, temperature AS value FROM archive WHERE temperature IS NOT NULL
  UNION ALL
  SELECT partition, "offset", 'humidity', sensor_id, event_time, humidity FROM archive WHERE humidity IS NOT NULL),
quartiles AS (
  SELECT sensor_id, metric, quantile_cont(value::DOUBLE, 0.25) AS q1, quantile_cont(value::DOUBLE, 0.75) AS q3 FROM vals GROUP BY ALL),
ranges AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM quartiles)
SELECT v.partition, v."offset", v.metric, v.sensor_id, v.event_time, v.value, r.lower, r.upper
FROM vals v JOIN ranges r ON v.sensor_id IS NOT DISTINCT FROM r.sensor_id AND v.metric = r.metric
WHERE v.value < r.lower OR v.value > r.upper
"""


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule's overlapping window alerts joined into episodes, so that one incident is one row."""
    return incidents.alert_episodes(window_rule_alerts_batch(spark, tables_dir))


ALERT_EPISODES_SQL = f"""
WITH fired AS (
  SELECT *, CASE WHEN metric = 'temperature' THEN t_avg ELSE h_avg END AS value FROM ({rule_alerts_sql()})),
marked AS (
  SELECT *, CASE WHEN lag(window_end) OVER (PARTITION BY rule_id, metric ORDER BY window_start) >= window_start THEN 0 ELSE 1 END AS apart
  FROM fired),
numbered AS (SELECT *, sum(apart) OVER (PARTITION BY rule_id, metric ORDER BY window_start) AS episode FROM marked)
SELECT rule_id, metric, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
       min(value) AS lowest, max(value) AS highest, any_value(code) AS code, any_value(message) AS message
FROM numbered GROUP BY rule_id, metric, episode
"""


def alert_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each window alert, the sensors without whose readings it would not have fired."""
    return incidents.alert_causes(live_readings(spark, tables_dir), rules_text(spark, tables_dir))


ALERT_CAUSES_SQL = READINGS_CTE + stats_cte() + ",\n" + RULE_BANDS_CTE + """,
vals AS (
  SELECT make_timestamp(w_us) AS window_start, 'temperature' AS metric, sensor_id, temperature AS value FROM window_pairs WHERE temperature IS NOT NULL
  UNION ALL
  SELECT make_timestamp(w_us), 'humidity', sensor_id, humidity FROM window_pairs WHERE humidity IS NOT NULL),
totals AS (SELECT window_start, metric, sum(value) AS total, count(*) AS n FROM vals GROUP BY ALL),
shares AS (SELECT window_start, metric, sensor_id, sum(value) AS own, count(*) AS own_n FROM vals GROUP BY ALL),
pairs AS (
  SELECT t.window_start, b.rule_id, metric, s.sensor_id, t.total / t.n AS window_avg, s.own / s.own_n AS sensor_avg,
         CASE WHEN t.n > s.own_n THEN (t.total - s.own) / (t.n - s.own_n) END AS avg_without, b.lo, b.hi
  FROM totals t JOIN live_bands b USING (metric) JOIN shares s USING (window_start, metric)
  WHERE t.total / t.n > b.lo AND t.total / t.n < b.hi)
SELECT window_start, rule_id, metric, sensor_id, window_avg, sensor_avg, avg_without
FROM pairs WHERE avg_without IS NULL OR avg_without <= lo OR avg_without >= hi
"""


def alert_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts that were never published, and published alerts that the complete readings do not support."""
    stats = window_averages(live_readings(spark, tables_dir))
    return incidents.alert_audit(rule_alerts(stats, rules_text(spark, tables_dir)), alert_state_table(spark, tables_dir), stats)


ALERT_AUDIT_SQL = f"""
WITH expected AS (SELECT DISTINCT window_start, code FROM ({rule_alerts_sql()})),
published AS (SELECT * FROM ({ALERT_STATE_UPSERT_SQL})),
averages AS (SELECT * FROM ({WINDOW_AVERAGES_SQL})),
keys AS (SELECT window_start, code FROM expected UNION SELECT window_start, code FROM published)
SELECT k.window_start, k.code,
       CASE WHEN p.window_start IS NULL THEN 'missing' WHEN e.window_start IS NULL THEN 'unfounded' ELSE 'confirmed' END AS status,
       a.t_avg, a.h_avg, p.t_avg AS published_t_avg, p.h_avg AS published_h_avg
FROM keys k
LEFT JOIN expected e ON e.window_start = k.window_start AND e.code IS NOT DISTINCT FROM k.code
LEFT JOIN published p ON p.window_start = k.window_start AND p.code IS NOT DISTINCT FROM k.code
LEFT JOIN averages a ON a.window_start = k.window_start
"""


def rule_fire_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule and day, the windows in which the rule fired and their share, to find rules that never or always fire."""
    stats, rules = window_averages(live_readings(spark, tables_dir)), rules_text(spark, tables_dir)
    return incidents.rule_fire_rates(stats, rule_alerts(stats, rules), rules)


RULE_FIRE_RATES_SQL = f"""
WITH fired AS (
  SELECT rule_id, window_start::DATE AS day, count(DISTINCT window_start) AS n FROM ({rule_alerts_sql()}) GROUP BY ALL),
days AS (SELECT window_start::DATE AS day, count(*) AS windows FROM ({WINDOW_AVERAGES_SQL}) GROUP BY ALL)
SELECT r.id AS rule_id, d.day, r.code, d.windows, coalesce(f.n, 0) AS windows_fired, coalesce(f.n, 0) / d.windows AS fired_share
FROM days d CROSS JOIN alert_rules r LEFT JOIN fired f ON f.rule_id = r.id AND f.day = d.day
"""


def sensor_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An hourly series per sensor with its last known values carried forward, for charts, comparisons and forecasts."""
    return last_known.sensor_timeline(live_readings(spark, tables_dir), sensor_records(spark, tables_dir))


# The newest non-null value of each metric, to be read over rows of timed readings.
LAST_VALUES = ", ".join(
    f"arg_max({m}, epoch_us(event_time)::HUGEINT * 10000000000 + {m}) FILTER (WHERE {m} IS NOT NULL) AS {m}" for m in ("temperature", "humidity")
)

SENSOR_TIMELINE_SQL = READINGS_CTE + f""",
span AS (SELECT min(broker_time) AS low, max(broker_time) AS high FROM raw_records WHERE topic = 'bldg.sensor-readings'),
hours AS (
  SELECT hour FROM (SELECT unnest(generate_series(date_trunc('hour', low), high, INTERVAL 1 HOUR)) AS hour FROM span), span WHERE hour >= low)
SELECT sensor_id, hour, {LAST_VALUES}, max(event_time) AS last_reported
FROM readings JOIN hours ON event_time <= hour GROUP BY sensor_id, hour
"""


def late_alert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts that late readings would add or take back, to judge what is lost when they are dropped."""
    return alert_changes.late_alert_changes(live_readings(spark, tables_dir), rules_text(spark, tables_dir))


LATE_ALERT_CHANGES_SQL = READINGS_CTE + stats_cte() + ",\n" + RULE_BANDS_CTE + """,
vals AS (
  SELECT w_us, metric, CASE WHEN metric = 'temperature' THEN temperature ELSE humidity END AS value,
         coalesce(epoch_us(broker_time) < w_us + 70000000, false) AS on_time
  FROM window_pairs, (VALUES ('humidity'), ('temperature')) m(metric)),
averages AS (
  SELECT make_timestamp(w_us) AS window_start, metric, avg(value) FILTER (on_time) AS on_time_avg, avg(value) AS final_avg,
         count(value) FILTER (NOT on_time) AS late_values
  FROM vals GROUP BY ALL),
tested AS (
  SELECT a.*, b.rule_id, b.code, coalesce(on_time_avg > lo AND on_time_avg < hi, false) AS early, coalesce(final_avg > lo AND final_avg < hi, false) AS final
  FROM averages a JOIN live_bands b USING (metric))
SELECT window_start, rule_id, metric, CASE WHEN final THEN 'missed' ELSE 'withdrawn' END AS change, on_time_avg, final_avg, late_values, code
FROM tested WHERE early <> final
"""
