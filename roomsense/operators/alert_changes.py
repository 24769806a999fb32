"""How window alerts would change: with the readings that came too late, or under other rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.operators.rules import TEMPERATURE, match_bands, rule_bands
from roomsense.operators.windows import DURATION_SECONDS, SLIDE_SECONDS, window_of


def late_alert_changes(
    readings: DataFrame,
    rules_text: DataFrame,
    delay_seconds: int = 10,
    duration_seconds: int = DURATION_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
) -> DataFrame:
    """Alerts that readings arriving after their window closed would add (``missed``) or take back (``withdrawn``).

    A reading is on time for a window if it reached the broker less than ``delay_seconds`` after the window's end. Both
    averages come from one aggregation, and only windows with late values are tested against the rules.
    """
    window = window_of(F.col("event_time"), duration_seconds, slide_seconds)
    timed = readings.where(F.col("event_time").isNotNull()).select(window.alias("w"), "broker_time", "temperature", "humidity")
    on_time = F.coalesce(F.col("broker_time") < F.col("w.end") + F.make_dt_interval(secs=F.lit(delay_seconds)), F.lit(False))
    timed = timed.withColumn("on_time", on_time)
    aggs = []
    for metric in ("temperature", "humidity"):
        m, late = metric[0], ~F.col("on_time") & F.col(metric).isNotNull()
        aggs += [F.avg(metric).alias(f"{m}_final"), F.avg(F.when(F.col("on_time"), F.col(metric))).alias(f"{m}_on_time"), F.count_if(late).alias(f"{m}_late")]
    windows = timed.groupBy("w").agg(*aggs).where("t_late > 0 or h_late > 0")
    side = lambda name: F.struct(F.lit(name).alias("side"), F.col(f"t_{name}").alias("t_avg"), F.col(f"h_{name}").alias("h_avg"))
    stats = windows.withColumn("s", F.explode(F.array(side("final"), side("on_time")))).select(F.col("w.start").alias("window_start"), "s.*", *windows.columns[1:])

    fired = match_bands(stats, rule_bands(rules_text))
    of_metric = lambda name: F.when(F.col("metric") == TEMPERATURE, F.col(f"t_{name}")).otherwise(F.col(f"h_{name}"))
    keys = ["window_start", "rule_id", "metric", "code"]
    fired = fired.select(*keys, "side", *[of_metric(n).alias(a) for n, a in (("on_time", "on_time_avg"), ("final", "final_avg"), ("late", "late_values"))])
    one_sided = fired.groupBy(*keys, "on_time_avg", "final_avg", "late_values").agg(F.min("side").alias("side"), F.max("side").alias("other")).where("side = other")
    change = F.when(F.col("side") == "final", "missed").otherwise("withdrawn")
    return one_sided.select("window_start", "rule_id", "metric", change.alias("change"), "on_time_avg", "final_avg", "late_values", "code")


def rule_change_preview(stats: DataFrame, rules_text: DataFrame, changed_rules: DataFrame) -> DataFrame:
    """Per rule and metric, the windows that fire under the current and the changed rules, and those gained and lost.

    Every rule of either table has a row for both metrics, with zeros where it never fires. Codes and messages are not
    compared. The bands of both tables are matched together, so the window averages are worked out once.
    """
    tables = {"before": rules_text, "after": changed_rules}
    bands = [rule_bands(rules).withColumn("side", F.lit(side)) for side, rules in tables.items()]
    fired = match_bands(stats, bands[0].unionByName(bands[1])).groupBy("rule_id", "metric", "window_start")
    fired = fired.agg(*[F.max(F.when(F.col("side") == side, 1).otherwise(0)).alias(side) for side in tables])
    metrics = F.explode(F.array(F.lit("humidity"), F.lit("temperature")))
    ids = rules_text.select("id").union(changed_rules.select("id")).distinct()
    # Rules that never fire take part as rows that count nothing.
    silent = ids.select(F.col("id").alias("rule_id"), metrics.alias("metric"), F.lit(0).alias("before"), F.lit(0).alias("after"))
    count = lambda condition, name: F.count_if(condition).alias(name)
    before, after = F.col("before") == 1, F.col("after") == 1
    return fired.select("rule_id", "metric", "before", "after").union(silent).groupBy("rule_id", "metric").agg(
        count(before, "windows_before"), count(after, "windows_after"), count(after & ~before, "gained"), count(before & ~after, "lost")
    )
