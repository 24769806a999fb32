"""Write-once folders for idempotent batch output.

A batch that Structured Streaming runs again after a failure must not leave
a second copy of its output, and nothing a job did not create in the same
run may be deleted. Both hold when every write goes to a fresh
``attempt=<millis>-<id>`` folder under the batch's slot and readers take
only the newest attempt of each slot: a replay adds an attempt that
supersedes the earlier one, and no folder is ever overwritten.

Slots are found by listing folders on the Spark driver (file-system metadata
only, one entry per batch), then read in one Spark scan.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

ATTEMPT = "attempt"


def new_attempt() -> str:
    """A new attempt id; ids sort by creation time."""
    return f"{time.time_ns() // 1_000_000:013d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def child_folders(spark: SparkSession, path: str, prefix: str) -> dict[str, str]:
    """``{value: full path}`` of the ``<prefix>=<value>`` folders in ``path``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return {}
    found = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            found[name.split("=", 1)[1]] = status.getPath().toString()
    return found


def file_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def has_marker(spark: SparkSession, path: str) -> bool:
    return file_exists(spark, path.rstrip("/") + "/_SUCCESS")


def latest_attempt(spark: SparkSession, slot: str, committed_only: bool = True) -> str | None:
    """Path of the newest attempt in a slot (with a finished write when asked)."""
    attempts = child_folders(spark, slot, ATTEMPT)
    for name in sorted(attempts, reverse=True):
        if not committed_only or has_marker(spark, attempts[name]):
            return attempts[name]
    return None


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished folder its final name; if that is taken, both stay as they are."""
    fs, to = _fs(spark, target)
    if fs.exists(to):
        return
    fs.mkdirs(to.getParent())
    if not fs.rename(_fs(spark, source)[1], to):
        raise OSError(f"cannot move {source} to {target}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders they wrote in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def child_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()] if fs.exists(hpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small UTF-8 file."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file that appears whole or not at all; ``path`` must be new."""
    fs, hpath = _fs(spark, path)
    unfinished = _fs(spark, f"{path}.unfinished-{uuid.uuid4().hex[:8]}")[1]
    stream = fs.create(unfinished, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(unfinished, hpath):
        raise OSError(f"cannot write {path}")
