"""Pack tokenized documents into as few fixed-length training sequences as possible.

What decides a packing is how many pieces there are of each length, a table no longer than a sequence. The
best-two-fit plan is made from those counts on the Spark driver, as bins repeated many times; every piece then
finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.storage import stored
from roomsense.llm.tokens import token_ids, tokenizer_file
from roomsense.sources.tables import read_table


def plan_bins(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Bins as (lengths, times) that use up ``counts[length]`` pieces of each length; the last index is a bin's size.

    Each bin takes the longest piece left, then again and again the longest that fits. Then its smallest piece
    gives way to the two unused pieces that together fill the freed gap best, if they fill it better.
    """
    left, size = counts.astype(np.int64).copy(), len(counts) - 1
    lengths = np.arange(size + 1)
    plan = []
    while left.any():
        free, room, chosen = left.copy(), size, []
        while len(fits := np.flatnonzero(free[: room + 1])):
            chosen.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= int(fits[-1])
        if room and len(chosen) > 1:
            gap = room + chosen[-1]
            at_most = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            first = np.flatnonzero(free[: gap + 1])
            second = at_most[gap - first]
            second = np.where((second == first) & (free[first] < 2), at_most[np.maximum(second - 1, 0)], second)
            filled = np.where(second > 0, first + second, 0)
            if len(first) and filled.max() > chosen[-1]:
                best = int(filled.argmax())
                chosen[-1:] = sorted((int(first[best]), int(second[best])), reverse=True)
        used = np.bincount(chosen, minlength=size + 1)
        times = int((left[used > 0] // used[used > 0]).min())
        left -= used * times
        plan.append((chosen, times))
    return plan


def pack_documents(docs: DataFrame, vocabulary: str, *, size: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Packs the whole texts of ``docs(doc_id, text)`` into sequences of at most ``size`` tokens.

    A document is its token ids and ``end_id``; a null text is empty. Only documents longer than a sequence are
    cut, into full pieces after a first one that may be shorter. Returns one row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (its document's ids before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id``, ``offset`` in the sequence, and ``ids`` if asked for.
    Repeated rows are packed as often as they occur; ids may be null. ``vocabulary`` is a tokenizer file's content.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"] + ["ids"] * with_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long" + ", ids array<int>" * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                pieces = []
                for doc, ids in zip(rows.column(0).to_pylist(), token_ids(rows.column(1), vocabulary)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    bounds = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                        row = (doc, i, a, b - a, crc32(ids[a:b].tobytes()), part, int(seen[b - a]))
                        pieces.append((*row, ids[a:b].astype(np.int32)) if with_ids else row)
                        seen[b - a] += 1
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*pieces), types)], names)

    pieces = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema), "pieces")
    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n

    # Runs of ranks of one length that take the same place in a bin: (length, first rank) -> (first sequence, offset).
    taken, sequence, runs = np.zeros(size + 1, np.int64), 0, []
    for chosen, times in plan_bins(counts):
        offset = 0
        for length in chosen:
            runs.append(((length << 48) + int(taken[length]), sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    firsts, sequences, offsets = (np.array(x, np.int64) for x in zip(*sorted(runs))) if runs else [np.zeros(0, np.int64)] * 3

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = (batch.column("length").to_numpy() << 48) + batch.column("rank").to_numpy()
            run = np.searchsorted(firsts, at, "right") - 1
            kept = [batch.column(c) for c in names if c not in ("part", "rank")]
            found = [pa.array(sequences[run] + at - firsts[run]), pa.array(offsets[run])]
            yield pa.record_batch([*kept, *found], [c for c in names if c not in ("part", "rank")] + ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before")).select(names)
    return ranked.mapInArrow(place, schema.replace(", part int, rank long", "") + ", sequence_id long, offset long")


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    vocabulary = Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    return pack_documents(read_table(spark, tables_dir, "documents"), vocabulary)
