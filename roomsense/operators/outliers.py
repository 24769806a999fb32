"""Readings far from what their own sensor usually reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SENSOR = ("sensor_id", "metric")


def metric_readings(readings: DataFrame) -> DataFrame:
    """One row per reading and metric it has a value of."""
    pairs = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in ("temperature", "humidity")])
    return readings.select("partition", "offset", "sensor_id", "event_time", F.inline(pairs)).where("value is not null")


def usual_ranges(counts: DataFrame, k: float = 1.5) -> DataFrame:
    """``(sensor_id, metric, lower, upper)``: the quartiles widened by ``k`` times their distance.

    ``counts`` has how often each sensor reported each value. The value at any place of a sensor's sorted readings is
    read from running counts, so its readings are never brought together; places between two values are interpolated.
    """
    in_order = Window.partitionBy(*SENSOR).orderBy("value")
    known = counts.withColumns({"upto": F.sum("n").over(in_order), "all": F.sum("n").over(Window.partitionBy(*SENSOR))})

    def quartile(share: float) -> tuple[Column, Column, Column]:
        place = share * (F.col("all") - 1)
        at = lambda i: F.min(F.when(F.col("upto") > i, F.col("value")))
        return at(F.floor(place)), at(F.ceil(place)), F.max(place - F.floor(place))

    columns = [c.alias(f"{name}_{part}") for name, share in (("q1", 0.25), ("q3", 0.75)) for part, c in zip(("low", "high", "part"), quartile(share))]
    q1, q3 = (F.col(f"{q}_low") + F.col(f"{q}_part") * (F.col(f"{q}_high") - F.col(f"{q}_low")) for q in ("q1", "q3"))
    quartiles = known.groupBy(*SENSOR).agg(*columns).select(*SENSOR, q1.alias("q1"), q3.alias("q3"))
    spread = k * (F.col("q3") - F.col("q1"))
    return quartiles.select(*SENSOR, (F.col("q1") - spread).alias("lower"), (F.col("q3") + spread).alias("upper"))


def unusual_readings(readings: DataFrame, k: float = 1.5) -> DataFrame:
    """Values outside their own sensor's usual range, one row each; readings without a sensor id count as one sensor.

    Which values of a sensor are unusual is decided on the counts. Only then are the readings with such values looked
    up by sensor, metric and value, so a sensor that sends a large part of all readings is spread over its values.
    """
    values = metric_readings(readings)
    counts = values.groupBy(*SENSOR, "value").agg(F.count("*").alias("n"))
    same = lambda a, b, names: [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in names]
    judged = counts.alias("c").join(usual_ranges(counts, k).alias("r"), same("c", "r", SENSOR))
    unusual = judged.where("value < lower or value > upper").select("c.sensor_id", "c.metric", "value", "lower", "upper")
    found = values.alias("v").join(unusual.alias("u"), same("v", "u", (*SENSOR, "value")))
    return found.select("partition", "offset", "v.metric", "v.sensor_id", "event_time", "v.value", "lower", "upper")
