"""Command-line runner for the streaming alert jobs.

Examples::

    spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2 \\
        run_alerts.py windowed-alerts --rules rules.csv \\
        --kafka broker:9092 --kafka-setting security.protocol=SASL_SSL \\
        --source-topic bldg.sensor-readings --checkpoint hdfs:///alerts/ckpt/windowed \\
        --output hdfs:///alerts/windowed --mode append

    python -m roomsense.cli reading-alerts --source-folder /data/topics \\
        --sink-folder /data/alert-topics --checkpoint /data/ckpt/reading \\
        --output /data/quarantine --available-now

    python -m roomsense.cli read-alerts --source-folder /data/alert-topics \\
        --source-topic bldg.window-alerts --checkpoint /data/ckpt/reader \\
        --output /data/alerts-read --console-rows 20

Credentials are passed as ``--kafka-setting key=value`` pairs (or read from a
file with ``--kafka-settings-file``) and are never printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from roomsense.operators.windows import DURATION_SECONDS, SLIDE_SECONDS
from roomsense.schemas import RULE_TEXT_SCHEMA
from roomsense.sources.rules import read_rules_csv
from roomsense.sources.topics import (
    READINGS_TOPIC,
    WINDOW_ALERTS_TOPIC,
    KafkaConnection,
    KafkaTopics,
    TopicFolder,
)
from roomsense.streaming.alert_reader import AlertReaderJob
from roomsense.streaming.reading_alerts import ReadingAlertJob
from roomsense.streaming.runner import run_to_end, run_until_stopped
from roomsense.streaming.windowed import WindowedAlertJob


def _settings(pairs: list[str], path: str | None) -> dict[str, str]:
    lines = list(pairs)
    if path:
        with open(path, encoding="utf-8") as fh:
            lines += [ln.strip() for ln in fh if ln.strip() and not ln.lstrip().startswith("#")]
    settings = {}
    for line in lines:
        key, sep, value = line.partition("=")
        if not sep:
            raise SystemExit(f"setting without '=': {key}")
        settings[key.strip()] = value.strip()
    return settings


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="roomsense", description="Run a sensor alert stream.")
    p.add_argument("job", choices=["windowed-alerts", "reading-alerts", "read-alerts"])
    p.add_argument("--kafka", help="bootstrap servers; topics are read from and written to Kafka")
    p.add_argument("--kafka-setting", action="append", default=[], help="client setting key=value")
    p.add_argument("--kafka-settings-file", help="file of key=value client settings")
    p.add_argument("--source-folder", help="folder-backed source topic (instead of Kafka)")
    p.add_argument("--sink-folder", help="folder for the alert topics (instead of Kafka)")
    p.add_argument("--source-topic", help="default: the readings topic, or the window alert topic for read-alerts")
    p.add_argument("--alert-topic", default=WINDOW_ALERTS_TOPIC)
    p.add_argument("--rules", help="rule file (CSV with header) for windowed alerts")
    p.add_argument("--checkpoint", required=True, help="shared folder for offsets and state")
    p.add_argument("--output", required=True, help="folder for batch output, alerts read or quarantined records")
    p.add_argument("--mode", default="complete", choices=["complete", "update", "append"])
    p.add_argument("--window-seconds", type=int, default=DURATION_SECONDS, help="length of the averaged windows")
    p.add_argument("--slide-seconds", type=int, default=SLIDE_SECONDS, help="time between window starts")
    p.add_argument("--lateness-seconds", type=int, default=10, help="how late a reading may come in append and update mode")
    p.add_argument("--strict-time", action="store_true", help="accept only yyyy-MM-dd HH:mm:ss event times")
    p.add_argument("--max-per-batch", type=int, help="records per micro-batch (Kafka)")
    p.add_argument("--trigger-seconds", type=float, help="start batches at this interval")
    p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    p.add_argument("--console-rows", type=int, default=0, help="print each batch, untruncated")
    p.add_argument(
        "--deterministic-keys",
        action="store_true",
        help="key window alerts by window, rule and metric so readers can drop re-sent copies",
    )
    p.add_argument("--retain-batches", type=int, help="keep the batch log of only the last N batches (complete mode)")
    p.add_argument("--rocksdb", action="store_true", help="keep window state in RocksDB (large or long-lived state)")
    p.add_argument("--state-partitions", type=int, help="shuffle partitions of the window state; fixed at the first start")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"roomsense-{args.job}").getOrCreate()
    if args.rocksdb:
        spark.conf.set(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    if args.state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(args.state_partitions))
    topic = args.source_topic or (args.alert_topic if args.job == "read-alerts" else READINGS_TOPIC)
    if args.kafka:
        kafka = KafkaTopics(KafkaConnection(args.kafka, _settings(args.kafka_setting, args.kafka_settings_file)))
        source = kafka.read_stream(spark, topic, max_per_batch=args.max_per_batch)
        sink = kafka
    else:
        if not args.source_folder or not (args.sink_folder or args.job == "read-alerts"):
            raise SystemExit("give --kafka, or --source-folder and, to send alerts, --sink-folder")
        source = TopicFolder(args.source_folder).read_stream(spark, topic)
        sink = TopicFolder(args.sink_folder or args.source_folder)
    if args.job == "windowed-alerts":
        if not args.rules:
            raise SystemExit("windowed-alerts needs --rules")
        if args.rules.endswith(".csv"):
            rules = read_rules_csv(spark, args.rules)
        else:
            rules = spark.read.schema(RULE_TEXT_SCHEMA).parquet(args.rules)
        job = WindowedAlertJob(
            rules_text=rules,
            alert_topics=sink,
            output_root=args.output,
            checkpoint=args.checkpoint,
            output_mode=args.mode,
            duration_seconds=args.window_seconds,
            slide_seconds=args.slide_seconds,
            delay_seconds=args.lateness_seconds,
            strict_time=args.strict_time,
            alert_topic=args.alert_topic,
            console_rows=args.console_rows,
            deterministic_keys=args.deterministic_keys,
            retain_batches=args.retain_batches,
            trigger_seconds=args.trigger_seconds,
            available_now=args.available_now,
        )
    elif args.job == "read-alerts":
        job = AlertReaderJob(
            args.output,
            checkpoint=args.checkpoint,
            console_rows=args.console_rows,
            trigger_seconds=args.trigger_seconds,
            available_now=args.available_now,
        )
    else:
        job = ReadingAlertJob(
            sink,
            quarantine_root=args.output,
            checkpoint=args.checkpoint,
            trigger_seconds=args.trigger_seconds,
            available_now=args.available_now,
        )
    query = job.start(source)
    if args.available_now:
        run_to_end(query)
    else:
        run_until_stopped(query)


if __name__ == "__main__":
    main(sys.argv[1:])
