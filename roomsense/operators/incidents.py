"""What lies behind window alerts: episodes, the sensors that decide them, missing ones, and rules that never fire."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.functions.numbers import strictly_inside
from roomsense.functions.times import utc_date
from roomsense.operators.rules import TEMPERATURE, match_bands, rule_bands
from roomsense.operators.windows import DURATION_SECONDS, SLIDE_SECONDS, window_of

EPISODE_RULE = ("rule_id", "metric", "code", "message")


def _joined_stretches(stretches: DataFrame, *by: str) -> DataFrame:
    """Overlapping and touching stretches of time of one rule and metric as one, within each group of ``by``."""
    in_order = Window.partitionBy("rule_id", "metric", *by).orderBy("episode_start", "episode_end")
    reached = F.max("episode_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(reached >= F.col("episode_start"), 0).otherwise(1)
    numbered = stretches.withColumn("apart", apart).withColumn("number", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*EPISODE_RULE, *by, "number").agg(
        F.min("episode_start").alias("episode_start"),
        F.max("episode_end").alias("episode_end"),
        F.sum("windows").alias("windows"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """Window alerts joined into episodes: each rule's and metric's longest unbroken stretches of alerted time.

    ``alerts`` is the output of :func:`roomsense.operators.rules.rule_alerts`. Alerts are first joined day by day, so
    one rule that fires in every window is spread over as many tasks as there are days; what is left of each day
    is then joined at the seams.
    """
    value = F.when(F.col("metric") == TEMPERATURE, F.col("t_avg")).otherwise(F.col("h_avg"))
    stretches = alerts.select(
        *EPISODE_RULE,
        F.col("window_start").alias("episode_start"),
        F.col("window_end").alias("episode_end"),
        F.lit(1).cast("long").alias("windows"),
        value.alias("lowest"),
        value.alias("highest"),
        utc_date(F.col("window_start")).alias("day"),
    )
    episodes = _joined_stretches(_joined_stretches(stretches, "day").drop("day", "number"))
    return episodes.select("rule_id", "metric", "episode_start", "episode_end", "windows", "lowest", "highest", "code", "message")


def _mean(total: Column, number: Column) -> Column:
    return total / F.nullif(number, F.lit(0))


def alert_causes(
    readings: DataFrame, rules_text: DataFrame, duration_seconds: int = DURATION_SECONDS, slide_seconds: int = SLIDE_SECONDS
) -> DataFrame:
    """The sensors without whose readings a window alert would not have fired.

    Readings are summed once per window and sensor. The mean without a sensor is then the window's total less that
    sensor's share, so no reading is paired with another. It is tested against the band that fired; a sensor that is alone
    in its window leaves no mean and decides the alert. Readings without a sensor id count as one sensor.
    """
    parts = [f(c).alias(f"{c[0]}_{name}") for c in ("temperature", "humidity") for name, f in (("sum", F.sum), ("count", F.count))]
    names = ("t_sum", "t_count", "h_sum", "h_count")
    window = window_of(F.col("event_time"), duration_seconds, slide_seconds)
    shares = readings.groupBy(window.alias("w"), "sensor_id").agg(*parts).select(F.col("w.start").alias("window_start"), "sensor_id", *names)
    totals = shares.groupBy("window_start").agg(*[F.sum(c).alias(f"all_{c}") for c in names])
    stats = totals.select(
        "*", _mean(F.col("all_t_sum"), F.col("all_t_count")).alias("t_avg"), _mean(F.col("all_h_sum"), F.col("all_h_count")).alias("h_avg")
    )
    pairs = match_bands(stats, rule_bands(rules_text)).join(shares, "window_start")
    of_metric = lambda end: F.when(F.col("metric") == TEMPERATURE, F.col(end.format("t"))).otherwise(F.col(end.format("h")))
    own_sum, own_count = of_metric("{}_sum"), of_metric("{}_count")
    without = _mean(of_metric("all_{}_sum") - F.coalesce(own_sum, F.lit(0)), of_metric("all_{}_count") - own_count)
    found = pairs.where(own_count > 0).select(
        "window_start", "rule_id", "metric", "sensor_id", F.col("value").alias("window_avg"),
        _mean(own_sum, own_count).alias("sensor_avg"), without.alias("avg_without"), "lo", "hi",
    )
    decides = F.col("avg_without").isNull() | ~strictly_inside(F.col("avg_without"), F.col("lo"), F.col("hi"))
    return found.where(decides).drop("lo", "hi")


def alert_audit(alerts: DataFrame, published: DataFrame, stats: DataFrame) -> DataFrame:
    """Alerts that the readings support but nobody published, and published ones that they do not support.

    ``alerts`` are those that complete readings give, ``published`` is the current alert table and ``stats`` the window
    averages. Both sides are joined by window start and code, where a null code equals a null code; ``status`` is
    ``confirmed``, ``missing`` or ``unfounded``.
    """
    expected = alerts.select("window_start", "code").distinct().withColumn("expected", F.lit(True)).alias("e")
    sent = published.select(
        "window_start", "code", F.lit(True).alias("sent"), F.col("t_avg").alias("published_t_avg"), F.col("h_avg").alias("published_h_avg")
    ).alias("p")
    same = (F.col("e.window_start") == F.col("p.window_start")) & F.col("e.code").eqNullSafe(F.col("p.code"))
    status = F.when(F.col("sent").isNull(), "missing").when(F.col("expected").isNull(), "unfounded").otherwise("confirmed")
    both = expected.join(sent, same, "full_outer").select(
        F.coalesce("e.window_start", "p.window_start").alias("window_start"),
        F.coalesce("e.code", "p.code").alias("code"),
        status.alias("status"),
        "published_t_avg",
        "published_h_avg",
    )
    found = both.join(stats.select("window_start", "t_avg", "h_avg"), "window_start", "left")
    return found.select("window_start", "code", "status", "t_avg", "h_avg", "published_t_avg", "published_h_avg")


def rule_fire_rates(stats: DataFrame, alerts: DataFrame, rules_text: DataFrame) -> DataFrame:
    """Per rule and UTC day, how many windows the rule fired in and their share of the day's windows.

    Every rule has a row for every day with windows, so rules that never fire show up with zeros. The grid has a row for each
    rule and day and does not grow with the readings.
    """
    day = utc_date(F.col("window_start")).alias("day")
    windows = stats.groupBy(day).agg(F.count("*").alias("windows"))
    fired = alerts.select("rule_id", "window_start").distinct().groupBy("rule_id", day).agg(F.count("*").alias("fired"))
    grid = windows.crossJoin(rules_text.select(F.col("id").alias("rule_id"), "code"))
    counted = grid.join(fired, ["rule_id", "day"], "left").withColumn("windows_fired", F.coalesce("fired", F.lit(0)).cast("long"))
    return counted.select("rule_id", "day", "code", "windows", "windows_fired", (F.col("windows_fired") / F.col("windows")).alias("fired_share"))
