"""Alert rules: bound parsing, band tables and matching window averages.

A rule carries a humidity band and a temperature band. A window average
strictly inside a band fires that band, so one rule can fire twice for one
window, and nothing is deduplicated. ``-999,-999`` disables a band only
because the open interval is empty; ``-999`` is an ordinary number.

Matching is a range join. Rules are unpivoted into *bands*
``(rule_id, metric, lo, hi, code, message)`` and window averages into
``(metric, value)`` rows, then joined on ``metric`` with
``lo < value < hi``. The band table is a rule file, so it is broadcast, after
its size is checked; a band table above the limit is joined instead on
``(metric, value bucket)``, which shuffles both sides and stays exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.functions.numbers import bound_value, strictly_inside, usable_band
from roomsense.schemas import BOUND_COLUMNS

TEMPERATURE = "temperature"
HUMIDITY = "humidity"

# Bands per broadcast; a rule file is far smaller, so this only guards misuse.
MAX_BROADCAST_BANDS = 100_000
# Buckets per metric for the shuffled range join above that size.
RANGE_JOIN_BUCKETS = 1024


def rule_bounds(rules_text: DataFrame) -> DataFrame:
    """Four rows per rule: each bound's text, its double value and readability."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("bound"), F.col(c).alias("bound_text")) for c in BOUND_COLUMNS]
    )
    return (
        rules_text.select("id", F.inline(pairs))
        .withColumn("bound_value", bound_value(F.col("bound_text")))
        .withColumn("readable", F.col("bound_value").isNotNull())
    )


def typed_bounds(rules_text: DataFrame) -> DataFrame:
    """Rules with their four bounds as doubles, code and message verbatim."""
    return rules_text.select(
        F.col("id").alias("rule_id"),
        *[bound_value(F.col(c)).alias(c) for c in BOUND_COLUMNS],
        "code",
        "message",
    )


def rule_bands(rules_text: DataFrame, keep_bounds: bool = False) -> DataFrame:
    """Live bands: one row per rule and metric whose open interval can hold a value.

    With ``keep_bounds`` every band also carries its rule's four bounds.
    """
    typed = typed_bounds(rules_text)
    bands = F.array(
        F.struct(F.lit(HUMIDITY).alias("metric"), F.col("humidity_min").alias("lo"), F.col("humidity_max").alias("hi")),
        F.struct(
            F.lit(TEMPERATURE).alias("metric"), F.col("temperature_min").alias("lo"), F.col("temperature_max").alias("hi")
        ),
    )
    extra = list(BOUND_COLUMNS) if keep_bounds else []
    out = typed.select("rule_id", F.inline(bands), "code", "message", *extra)
    return out.where(usable_band(F.col("lo"), F.col("hi")))


def rule_table_validation(rules_text: DataFrame) -> DataFrame:
    """Per rule: unreadable bound count, live bands, and the rule it repeats.

    ``duplicate_of`` is the smallest other id with equal bound values (null
    equals null), equal code and equal message. Rule files are small and do
    not grow with the readings, so the repeat check partitions the rule
    table by its content.
    """
    typed = typed_bounds(rules_text)
    unreadable = sum((F.col(c).isNull().cast("int") for c in BOUND_COLUMNS), F.lit(0))
    content = [*BOUND_COLUMNS, "code", "message"]
    same = Window.partitionBy(*content)
    first = typed.withColumn("_first", F.min("rule_id").over(same))
    second = first.withColumn(
        "_second", F.min(F.when(F.col("rule_id") != F.col("_first"), F.col("rule_id"))).over(same)
    )
    return second.select(
        F.col("rule_id").alias("id"),
        unreadable.cast("int").alias("unreadable_bounds"),
        F.coalesce(usable_band(F.col("humidity_min"), F.col("humidity_max")), F.lit(False)).alias("humidity_live"),
        F.coalesce(usable_band(F.col("temperature_min"), F.col("temperature_max")), F.lit(False)).alias(
            "temperature_live"
        ),
        F.when(F.col("rule_id") == F.col("_first"), F.col("_second"))
        .otherwise(F.col("_first"))
        .alias("duplicate_of"),
    )


def metric_values(stats: DataFrame) -> DataFrame:
    """Unpivot window averages into one ``(metric, value)`` row per non-null average."""
    pairs = F.array(
        F.struct(F.lit(TEMPERATURE).alias("metric"), F.col("t_avg").alias("value")),
        F.struct(F.lit(HUMIDITY).alias("metric"), F.col("h_avg").alias("value")),
    )
    return stats.select("*", F.inline(pairs)).where(F.col("value").isNotNull())


def at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads no more than ``limit + 1``."""
    if limit < 0:
        return False
    return df.limit(limit + 1).count() <= limit


def _bucket(value: Column, buckets: int) -> Column:
    """The bucket of a value; what lies outside the edges belongs to the first or last one."""
    place = (value - F.col("_low")) / F.col("_width")
    return F.floor(F.greatest(F.lit(0.0), F.least(F.lit(buckets - 1.0), place))).cast("long")


def _bucketed_band_join(values: DataFrame, bands: DataFrame, buckets: int) -> DataFrame:
    """Exact range join without a broadcast of the bands, for very large band tables.

    The span of each metric's finite bounds is cut into equal buckets. A
    value falls in one of them and a band covers a run of them, so joining on
    ``(metric, bucket)`` and then testing ``lo < value < hi`` finds every
    match exactly once. The edges depend on the bands alone, which lets the
    values be a stream.
    """
    finite = [F.when(F.abs(F.col(c)) < float("inf"), F.col(c)) for c in ("lo", "hi")]
    spans = bands.groupBy("metric").agg(
        F.coalesce(F.min(F.least(*finite)), F.lit(0.0)).alias("_low"),
        F.coalesce(F.max(F.greatest(*finite)), F.lit(0.0)).alias("_high"),
    )
    width = F.col("_high") / buckets - F.col("_low") / buckets
    spans = spans.select("metric", "_low", F.when(width > 0, width).otherwise(F.lit(1.0)).alias("_width"))
    covered = F.explode(F.sequence(_bucket(F.col("lo"), buckets), _bucket(F.col("hi"), buckets)))
    v = values.join(F.broadcast(spans), "metric").withColumn("_bucket", _bucket(F.col("value"), buckets))
    b = bands.join(F.broadcast(spans), "metric").withColumn("_bucket", covered)
    joined = v.drop("_low", "_width").join(b.drop("_low", "_width"), ["metric", "_bucket"])
    return joined.where(strictly_inside(F.col("value"), F.col("lo"), F.col("hi"))).drop("_bucket")


def match_bands(
    stats: DataFrame,
    bands: DataFrame,
    max_broadcast_bands: int = MAX_BROADCAST_BANDS,
    range_join_buckets: int = RANGE_JOIN_BUCKETS,
) -> DataFrame:
    """Window averages joined with every band whose metric average is strictly inside.

    Output: the stats columns, ``metric``, ``value`` (the average compared),
    and the band columns. A null average matches nothing.
    """
    values = metric_values(stats)
    if at_most(bands, max_broadcast_bands):
        return values.join(
            F.broadcast(bands),
            (values["metric"] == bands["metric"]) & strictly_inside(values["value"], bands["lo"], bands["hi"]),
        ).drop(bands["metric"])
    return _bucketed_band_join(values, bands, max(1, int(math.ceil(range_join_buckets))))


def band_join(stats: DataFrame, rules_text: DataFrame) -> DataFrame:
    """One row per window and live band that fires."""
    matched = match_bands(stats, rule_bands(rules_text))
    return matched.select("window_start", "window_end", "rule_id", "metric", "value", "lo", "hi", "code", "message")


def rule_alerts(stats: DataFrame, rules_text: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Window alerts: one row per (group,) window, rule and band that fires."""
    matched = match_bands(stats, rule_bands(rules_text))
    return matched.select(
        *by, "window_start", "window_end", "rule_id", "metric", "t_avg", "h_avg", "code", "message"
    )


def single_band(stats: DataFrame, rules_text: DataFrame, metric: str) -> DataFrame:
    """Windows whose average of one metric lies strictly inside a rule's band."""
    bands = rule_bands(rules_text).where(F.col("metric") == metric)
    matched = match_bands(stats, bands)
    return matched.select("window_start", "window_end", "rule_id", "t_avg", "h_avg", "code", "message")


def union_matches(stats: DataFrame, rules_text: DataFrame) -> DataFrame:
    """Temperature and humidity band matches as one multiset, bounds attached.

    Both bands are matched in a single join against the unpivoted band
    table, so the aggregate feeding it is computed once; a rule matching on
    both bands still yields two rows.
    """
    matched = match_bands(stats, rule_bands(rules_text, keep_bounds=True))
    return matched.select(
        "window_start", "window_end", "t_avg", "h_avg", "rule_id", *BOUND_COLUMNS, "code", "message"
    )


def alert_projection(matches: DataFrame) -> DataFrame:
    """Matched rows reduced to the alert shape; rule id and bounds dropped."""
    return matches.select("window_start", "window_end", "t_avg", "h_avg", "code", "message")


def stats_cross_rules(stats: DataFrame, rules_text: DataFrame, max_rules: int = MAX_BROADCAST_BANDS) -> DataFrame:
    """Every window paired with every rule, before any band is tested.

    The product is linear in the windows because the rule file is small;
    its size is checked before it is broadcast, and a larger rule table is
    paired without a broadcast.
    """
    rules = typed_bounds(rules_text)
    paired = F.broadcast(rules) if at_most(rules, max_rules) else rules
    return stats.select("window_start", "t_avg", "h_avg").crossJoin(paired)
