r"""Shared DuckDB SQL used to state query results for tests.

``READINGS_CTE`` decodes the ``sensor_messages`` view the way the jobs do:
UTF-8 text or a reject reason, integer-only metrics, and event times read
leniently and strictly as UTC. It defines ``readings_all`` (every record)
and ``readings`` (decodable records of the live readings topic). Each
statement that uses it is a single ``WITH ... SELECT``.
"""

from __future__ import annotations

READINGS_CTE = r"""
WITH raw_records AS (
  SELECT topic, partition, "offset", timezone('UTC', "timestamp") AS broker_time, key, value,
         CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt
  FROM sensor_messages),
classified AS (
  SELECT *,
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
              WHEN txt IS NULL THEN 'not_utf8'
              WHEN NOT coalesce(json_valid(txt), false) THEN 'not_json_object'
              WHEN json_type(txt) <> 'OBJECT' THEN 'not_json_object' END AS reject_reason
  FROM raw_records),
typed AS (
  SELECT *,
         CASE WHEN reject_reason IS NULL THEN json_type(txt, '$.sensor_id') END AS sid_type,
         CASE WHEN reject_reason IS NULL THEN json_type(txt, '$.temperature') END AS t_type,
         CASE WHEN reject_reason IS NULL THEN json_type(txt, '$.humidity') END AS h_type,
         CASE WHEN reject_reason IS NULL THEN json_extract_string(txt, '$.timestamp') END AS ts_text
  FROM classified),
fields AS (
  SELECT *,
         CASE WHEN sid_type IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.sensor_id') AS INTEGER) END AS sensor_id,
         CASE WHEN t_type IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.temperature') AS INTEGER) END AS temperature,
         CASE WHEN h_type IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.humidity') AS INTEGER) END AS humidity,
         CASE WHEN t_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(txt, '$.temperature') AS DOUBLE) END AS temperature_d,
         CASE WHEN h_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(txt, '$.humidity') AS DOUBLE) END AS humidity_d,
         CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?')
              THEN timezone('UTC', try_cast(
                     CASE WHEN length(ts_text) = 10 THEN ts_text || 'T00:00:00+00:00'
                          WHEN ts_text LIKE '%Z' OR substr(ts_text, length(ts_text) - 5, 1) IN ('+', '-') THEN ts_text
                          ELSE ts_text || '+00:00' END AS TIMESTAMPTZ)) END AS event_time,
         CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN timezone('UTC', try_cast(ts_text || '+00:00' AS TIMESTAMPTZ)) END AS event_time_strict
  FROM typed),
readings_all AS (
  SELECT *,
         reject_reason IS NOT NULL
           OR coalesce(sid_type NOT IN ('NULL') AND sensor_id IS NULL, false)
           OR coalesce(t_type NOT IN ('NULL') AND temperature IS NULL, false)
           OR coalesce(h_type NOT IN ('NULL') AND humidity IS NULL, false) AS corrupt
  FROM fields),
readings AS (
  SELECT * FROM readings_all WHERE topic = 'bldg.sensor-readings' AND reject_reason IS NULL)
"""

# The earliest copy of every delivery among ``readings`` (to follow ``READINGS_CTE``).
ARCHIVE_CTE = """,
archive AS (
  SELECT * EXCLUDE (copy), broker_time::DATE AS day FROM (
    SELECT *, row_number() OVER (
             PARTITION BY key, CASE WHEN key IS NOT NULL THEN value END,
                          CASE WHEN key IS NULL THEN partition END, CASE WHEN key IS NULL THEN "offset" END
             ORDER BY broker_time, partition, "offset") AS copy
    FROM readings)
  WHERE copy = 1)
"""

# Window alerts from window averages and the rule table; expects a ``stats``
# relation (window_start, window_end, t_avg, h_avg) defined before it.
RULE_BANDS_CTE = r"""
rule_values AS (
  SELECT id AS rule_id, code, message,
         CASE WHEN regexp_full_match(trim(humidity_min), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:-?infinity|nan)')
              THEN try_cast(trim(humidity_min) AS DOUBLE) END AS humidity_min,
         CASE WHEN regexp_full_match(trim(humidity_max), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:-?infinity|nan)')
              THEN try_cast(trim(humidity_max) AS DOUBLE) END AS humidity_max,
         CASE WHEN regexp_full_match(trim(temperature_min), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:-?infinity|nan)')
              THEN try_cast(trim(temperature_min) AS DOUBLE) END AS temperature_min,
         CASE WHEN regexp_full_match(trim(temperature_max), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:-?infinity|nan)')
              THEN try_cast(trim(temperature_max) AS DOUBLE) END AS temperature_max
  FROM alert_rules),
bands AS (
  SELECT rule_id, 'humidity' AS metric, humidity_min AS lo, humidity_max AS hi, code, message,
         humidity_min, humidity_max, temperature_min, temperature_max FROM rule_values
  UNION ALL
  SELECT rule_id, 'temperature', temperature_min, temperature_max, code, message,
         humidity_min, humidity_max, temperature_min, temperature_max FROM rule_values),
live_bands AS (
  SELECT * FROM bands WHERE lo IS NOT NULL AND hi IS NOT NULL AND NOT isnan(lo) AND NOT isnan(hi) AND lo < hi)
"""


def stats_cte(duration_seconds: int = 60, slide_seconds: int = 30, by: str = "", strict: bool = False) -> str:
    """``stats``: window averages of ``readings`` (to follow ``READINGS_CTE``)."""
    slide_us = slide_seconds * 1_000_000
    duration_us = duration_seconds * 1_000_000
    panes = duration_seconds // slide_seconds
    time_col = "event_time_strict" if strict else "event_time"
    group_cols = f"{by}, " if by else ""
    return f""",
window_pairs AS (
  SELECT r.*, (epoch_us({time_col}) // {slide_us} - i) * {slide_us} AS w_us
  FROM readings r, range({panes}) g(i) WHERE {time_col} IS NOT NULL),
stats AS (
  SELECT {group_cols}make_timestamp(w_us) AS window_start, make_timestamp(w_us + {duration_us}) AS window_end,
         count(*) AS readings, avg(temperature) AS t_avg, avg(humidity) AS h_avg
  FROM window_pairs GROUP BY {group_cols}w_us)
"""


def rule_alerts_sql(duration_seconds: int = 60, slide_seconds: int = 30, by: str = "", strict: bool = False) -> str:
    """Window alerts: one row per (group,) window, rule and band that fires."""
    group_cols = f"s.{by}, " if by else ""
    return (
        READINGS_CTE
        + stats_cte(duration_seconds, slide_seconds, by, strict)
        + ",\n"
        + RULE_BANDS_CTE
        + f"""
SELECT {group_cols}s.window_start, s.window_end, b.rule_id, b.metric, s.t_avg, s.h_avg, b.code, b.message
FROM stats s JOIN live_bands b
  ON (CASE WHEN b.metric = 'temperature' THEN s.t_avg ELSE s.h_avg END) > b.lo
 AND (CASE WHEN b.metric = 'temperature' THEN s.t_avg ELSE s.h_avg END) < b.hi
"""
    )
