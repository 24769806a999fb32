"""Keyed tables split by day, of which a micro-batch rewrites only the days it touches.

Every batch ends in a commit record: a small JSON file that names, for each day, the folder with that day's current
rows. A day that a batch does not touch keeps its folder from record to record. A batch that runs again starts from
the record before it and adds a newer one for itself, so replays and restarts never count anything twice, and
readers see a batch's days all at once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.sources.attempts import child_files, child_folders, new_attempt, read_text, remove_folder, write_text

NO_DAY = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class DayTable:
    """A table with one row per ``keys``, merged batch by batch and stored by ``day``.

    ``combine()`` returns the aggregates that merge rows of one key (such as ``sum`` of partial counts or ``max`` of a
    newest-record struct); with these the table is the same for any split of the input into batches. ``day()`` is the
    day of a merged row.

    Where the keys alone decide the day, a batch's rows meet earlier ones on their own days. Where a merge can move a
    row to another day, ``shared`` names a time column that all rows of a key have in common: only days whose range of
    that column overlaps the batch's are searched for earlier rows, and of rows without that time only each other.
    """

    root: str
    keys: Sequence[str]
    combine: Callable[[], Sequence[Column]]
    day: Callable[[], Column]
    shared: str | None = None
    _written: list[str] = field(default_factory=list)

    def _commits(self, spark: SparkSession) -> list[tuple[int, str]]:
        names = [n for n in child_files(spark, f"{self.root}/_commits") if n.endswith(".json")]
        return sorted((int(n.split("-", 1)[0]), n) for n in names)

    def _committed(self, spark: SparkSession, before: int | None = None) -> dict[str, dict]:
        found = [name for batch, name in self._commits(spark) if before is None or batch < before]
        return json.loads(read_text(spark, f"{self.root}/_commits/{found[-1]}")) if found else {}

    def days(self, spark: SparkSession) -> dict[str, str]:
        """The folder that holds each day's current rows."""
        return {day: entry["path"] for day, entry in self._committed(spark).items()}

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current rows with their ``day``; None before the first row."""
        paths = self.days(spark).values()
        return spark.read.parquet(*sorted(paths)).withColumn("day", self.day()) if paths else None

    def _write(self, rows: DataFrame, path: str) -> dict[str, dict]:
        """Write rows by day; returns the commit entry of each day written."""
        spark, rows = rows.sparkSession, rows.withColumn("day", self.day())
        if self.shared:
            rows = rows.sortWithinPartitions("day", self.shared)
        rows.write.partitionBy("day").parquet(path)
        entries = {day: {"path": folder} for day, folder in child_folders(spark, path, "day").items()}
        self._written += [e["path"] for e in entries.values()]
        if self.shared and entries:
            time = F.unix_micros(self.shared)
            ranges = spark.read.parquet(path).groupBy(F.coalesce(F.col("day").cast("string"), F.lit(NO_DAY)).alias("day")).agg(
                F.min(time).alias("low"), F.max(time).alias("high"), (F.count("*") > F.count(time)).alias("untimed")
            )
            for r in ranges.collect():
                entries[r.day] |= {"low": r.low, "high": r.high, "untimed": r.untimed}
        return entries

    def _days_with_earlier_rows(self, spark: SparkSession, new: dict[str, dict], current: dict[str, dict]) -> set[str]:
        """Other days that hold rows of the keys in ``new``."""
        if not self.shared:
            return set()
        spans = [(e["low"], e["high"]) for e in new.values() if e["low"] is not None]
        untimed = any(e["untimed"] for e in new.values())

        def may_hold(entry: dict) -> bool:
            timed = entry["low"] is not None and any(low <= entry["high"] and entry["low"] <= high for low, high in spans)
            return timed or untimed and entry["untimed"]

        near = [e["path"] for day, e in current.items() if day not in new and may_hold(e)]
        if not near:
            return set()
        wanted = F.col(self.shared).isNull() if untimed else F.lit(False)
        if spans:
            wanted |= F.col(self.shared).between(*[F.timestamp_micros(F.lit(f(x))) for f, x in zip((min, max), zip(*spans))])
        day = F.regexp_extract("_metadata.file_path", r"/day=([^/]+)/[^/]*$", 1)
        earlier = spark.read.parquet(*near).where(wanted).select(*self.keys, day.alias("day"))
        keys = spark.read.parquet(*[e["path"] for e in new.values()]).select(*self.keys)
        return {r.day for r in earlier.join(keys, list(self.keys), "left_semi").select("day").distinct().collect()}

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        """Merge a batch's rows, one for each of its keys, into the table."""
        spark, attempt = updates.sparkSession, new_attempt()
        folder = f"{self.root}/batch={int(batch_id)}/attempt={attempt}"
        current = self._committed(spark, before=int(batch_id))
        new = self._write(updates, f"{folder}/new")
        touched = new.keys() | self._days_with_earlier_rows(spark, new, current)
        earlier = [current[day]["path"] for day in sorted(touched & current.keys())]
        if earlier:
            rows = spark.read.parquet(*earlier, *[e["path"] for e in new.values()])
            new = self._write(rows.groupBy(*self.keys).agg(*self.combine()), f"{folder}/merged")
        # Without earlier rows on its days, the batch's own rows are their first version.
        commit = {day: e for day, e in current.items() if day not in touched} | new
        write_text(spark, f"{self.root}/_commits/{int(batch_id):012d}-{attempt}.json", json.dumps(commit))
        self._forget(spark, current, commit)

    def _forget(self, spark: SparkSession, *commits: dict[str, dict]) -> None:
        """Remove folders of this run that neither this batch's record nor the one it started from names.

        The next batch only runs after this one is done, so a replay starts from one of these two.
        """
        needed = {e["path"] for commit in commits for e in commit.values()}
        for path in [p for p in self._written if p not in needed]:
            remove_folder(spark, path)
            self._written.remove(path)
