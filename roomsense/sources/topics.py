"""Topic transports: Kafka, and Parquet folders with the same record layout.

Every job reads and writes topics through one record layout (the Kafka
source schema): ``key, value, topic, partition, offset, timestamp,
timestampType``. Two transports carry it:

* :class:`KafkaTopics` maps onto Spark's Kafka connector. Connection and
  credential settings come from the caller and are never printed or logged.
  It needs the ``spark-sql-kafka-0-10`` package on the classpath.
* :class:`TopicFolder` stores topics as Parquet under
  ``<root>/topic=<name>/writer=<id>/batch=<id>/``. A batch is written to a
  hidden folder and then renamed to its place, unless that is taken: a retried
  batch leaves no second copy for batch or stream readers, and nothing is
  overwritten. A stream writes under the id that Spark keeps in its checkpoint,
  so any number of streams can write to one topic, and one that starts over
  with a new checkpoint adds its records again.

Exported topic tables (one Parquet file or folder holding rows of several
topics) are read with :func:`read_export` and :func:`read_export_stream`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.schemas import ENVELOPE_SCHEMA
from roomsense.sources.attempts import child_folders, move_folder, remove_folder

# Topic names used by the alerting jobs.
READINGS_TOPIC = "bldg.sensor-readings"
WINDOW_ALERTS_TOPIC = "bldg.window-alerts"
TEMPERATURE_ALERTS_TOPIC = "bldg.temperature-alerts"
HUMIDITY_ALERTS_TOPIC = "bldg.humidity-alerts"
ALERT_TOPICS = (WINDOW_ALERTS_TOPIC, TEMPERATURE_ALERTS_TOPIC, HUMIDITY_ALERTS_TOPIC)

HEADERS_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

# Layout of a folder-backed topic: the record layout, optional headers, and
# the writer and batch of the record (directory levels, like topic).
FOLDER_SCHEMA = T.StructType(
    [f for f in ENVELOPE_SCHEMA.fields if f.name != "topic"]
    + [
        T.StructField("headers", HEADERS_TYPE),
        T.StructField("topic", T.StringType()),
        T.StructField("writer", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)

RECORD_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

DIRECT_WRITER = "direct"


class TopicSink(Protocol):
    """Anything a micro-batch of ``key``/``value`` records can be written to."""

    def write_batch(self, records: DataFrame, batch_id: int, topic: str | None = None) -> None: ...


def _topic_filter(df: DataFrame, topics: str | Iterable[str] | None) -> DataFrame:
    if topics is None:
        return df
    if isinstance(topics, str):
        return df.where(F.col("topic") == topics)
    return df.where(F.col("topic").isin(list(topics)))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_export(spark: SparkSession, path: str, topics: str | Iterable[str] | None = None) -> DataFrame:
    """Batch read of an exported topic table in the record layout."""
    return _topic_filter(spark.read.schema(ENVELOPE_SCHEMA).parquet(path), topics)


def read_export_stream(
    spark: SparkSession,
    path: str,
    topics: str | Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream an exported topic table from its earliest record.

    A file stream needs a folder: a table stored as a single file is streamed
    from its parent folder with a file-name filter, so other files there are
    ignored.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        df = reader.parquet(path)
    else:
        parent, _, name = path.rstrip("/").rpartition("/")
        df = reader.option("pathGlobFilter", name).parquet(parent or ".")
    return _topic_filter(df, topics)


def current_writer(spark: SparkSession) -> str:
    """The id of the stream whose batch is being written, kept in its checkpoint; ``direct`` outside streams."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or DIRECT_WRITER


@dataclass(frozen=True)
class TopicFolder:
    """Topics stored as Parquet folders, one subfolder per topic, writer and batch."""

    root: str

    def read(self, spark: SparkSession, topics: str | Iterable[str] | None = None) -> DataFrame:
        """Every record of the topics."""
        if not child_folders(spark, self.root, "topic"):
            return spark.createDataFrame([], FOLDER_SCHEMA)
        return _topic_filter(spark.read.schema(FOLDER_SCHEMA).parquet(self.root), topics)

    def read_stream(
        self,
        spark: SparkSession,
        topics: str | Iterable[str] | None = None,
        max_files_per_trigger: int | None = None,
    ) -> DataFrame:
        reader = spark.readStream.schema(FOLDER_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return _topic_filter(reader.parquet(self.root), topics)

    def _write_once(self, out: DataFrame, batch_id: int, max_records_per_file: int | None) -> None:
        spark, hidden = out.sparkSession, f"{self.root}/_batch-{uuid.uuid4().hex[:12]}"
        writer = out.write.partitionBy("topic")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
        writer.parquet(hidden)
        for name, written in child_folders(spark, hidden, "topic").items():
            move_folder(spark, written, f"{self.root}/topic={name}/writer={current_writer(spark)}/batch={int(batch_id)}")
        remove_folder(spark, hidden)

    def write_batch(
        self,
        records: DataFrame,
        batch_id: int,
        topic: str | None = None,
        max_records_per_file: int | None = None,
    ) -> None:
        """Write ``key``/``value`` rows (and ``topic``/``headers`` if present).

        Without ``topic`` each row goes to the topic its ``topic`` column
        names, so one pass feeds several topics. Partition, offset and record
        time are assigned here, as a broker would.
        """
        self._write_once(stamp_records(records, batch_id, topic), batch_id, max_records_per_file)

    def mirror_batch(self, records: DataFrame, batch_id: int, max_records_per_file: int | None = None) -> None:
        """Copy records in the broker layout as they are, positions and times kept.

        This replicates a topic (or part of one) into the folder, e.g. to
        replay it later with a cap of ``max_records_per_file`` per trigger.
        """
        out = records.select(
            *[c for c in RECORD_COLUMNS if c != "topic"],
            F.lit(None).cast(HEADERS_TYPE).alias("headers"),
            "topic",
        )
        self._write_once(out, batch_id, max_records_per_file)


def stamp_records(records: DataFrame, batch_id: int, topic: str | None = None) -> DataFrame:
    """Give rows the folder record layout: position, append time and headers.

    An offset is the batch id followed by the row's number in its partition
    (33 bits), so positions never repeat between batches. Each stream counts
    its partitions from a number of its own.
    """
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    writer = current_writer(records.sparkSession)
    first = 0 if writer == DIRECT_WRITER else crc32(writer.encode()) >> 1
    cols = set(records.columns)
    topic_col: Column = F.lit(topic) if topic is not None else F.col("topic")
    headers = F.col("headers") if "headers" in cols else F.lit(None).cast(HEADERS_TYPE)
    return records.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        ((F.lit(first).cast("long") + F.spark_partition_id()) % (1 << 31)).cast("int").alias("partition"),
        (F.lit(int(batch_id) << 33) + row).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestampType"),
        headers.alias("headers"),
        topic_col.alias("topic"),
    )


def as_records(df: DataFrame) -> DataFrame:
    """Project a folder read onto the record layout."""
    return df.select(*RECORD_COLUMNS)


@dataclass(frozen=True)
class KafkaConnection:
    """Broker address and client settings supplied by the caller.

    ``settings`` holds client options such as the security protocol, SASL
    mechanism or JAAS configuration; they are passed through with the
    ``kafka.`` prefix and are left out of ``repr`` so they are never logged.
    """

    bootstrap_servers: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        for k, v in self.settings.items():
            opts[k if k.startswith("kafka.") else f"kafka.{k}"] = str(v)
        return opts


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster, through Spark's Kafka connector."""

    connection: KafkaConnection

    def source_options(
        self,
        topics: str | Iterable[str],
        starting_offsets: str = "earliest",
        max_per_batch: int | None = None,
    ) -> dict[str, str]:
        names = topics if isinstance(topics, str) else ",".join(topics)
        opts = self.connection.options()
        opts.update({"subscribe": names, "startingOffsets": starting_offsets})
        if max_per_batch:
            opts["maxOffsetsPerTrigger"] = str(max_per_batch)
        return opts

    def read(self, spark: SparkSession, topics: str | Iterable[str]) -> DataFrame:
        return spark.read.format("kafka").options(**self.source_options(topics)).load()

    def read_stream(
        self,
        spark: SparkSession,
        topics: str | Iterable[str],
        starting_offsets: str = "earliest",
        max_per_batch: int | None = None,
    ) -> DataFrame:
        opts = self.source_options(topics, starting_offsets, max_per_batch)
        return spark.readStream.format("kafka").options(**opts).load()

    def sink_options(self, topic: str | None = None) -> dict[str, str]:
        opts = self.connection.options()
        if topic is not None:
            opts["topic"] = topic
        return opts

    def write_batch(self, records: DataFrame, batch_id: int, topic: str | None = None, **_: object) -> None:
        """Write ``key``/``value`` (and ``topic``/``headers``) rows to Kafka.

        Kafka delivery is at least once: a retried batch may be written
        twice, so readers should deduplicate by a deterministic record key.
        """
        cols = [c for c in ("key", "value", "topic", "headers") if c in records.columns]
        if topic is not None and "topic" in cols:
            cols.remove("topic")
        records.select(*cols).write.format("kafka").options(**self.sink_options(topic)).save()
