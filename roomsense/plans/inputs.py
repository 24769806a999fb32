"""Inputs shared by the jobs: topic records and the rule table of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsense.operators.readings import usable_readings
from roomsense.sources.tables import ALERT_RECORDS, ALERT_RULES, SENSOR_MESSAGES, read_table, table_path
from roomsense.sources.topics import READINGS_TOPIC, read_export


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than the cluster has cores.

    A table stored as one large row group is read by one task, which then
    parses every record alone. When the scan yields fewer partitions than
    the default parallelism, the records are dealt round-robin over that many
    partitions before any parsing. Inputs large enough to fill the cluster
    are left as they are, so this adds no shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def spread_stream_like(stream: DataFrame, files: DataFrame) -> DataFrame:
    """Spread a file stream whose files scan into fewer partitions than cores.

    ``files`` is a batch read of the same files; its scan layout decides,
    as in :func:`spread_small_input`. Each micro-batch is then dealt
    round-robin over the cores before parsing.
    """
    cores = stream.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        return stream.repartition(cores)
    return stream


def sensor_records(spark: SparkSession, tables_dir: str, topic: str | None = READINGS_TOPIC) -> DataFrame:
    """Records of the readings topic (all topics when ``topic`` is None)."""
    return spread_small_input(read_export(spark, table_path(tables_dir, SENSOR_MESSAGES), topic))


def alert_records(spark: SparkSession, tables_dir: str, topics=None) -> DataFrame:
    return spread_small_input(read_export(spark, table_path(tables_dir, ALERT_RECORDS), topics))


def rules_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ALERT_RULES)


def live_readings(spark: SparkSession, tables_dir: str, strict_time: bool = False) -> DataFrame:
    """Decodable readings of the readings topic, duplicates kept."""
    return usable_readings(sensor_records(spark, tables_dir), strict_time=strict_time)
