"""Remove passages that occur earlier in the corpus, byte by byte, with a sparse suffix array.

Of all suffixes only those at anchors are sorted: in every run of ``window`` bytes, the place whose next bytes hash
lowest. Equal runs have the same anchor, so whatever repeats meets at it. Anchored suffixes are range-partitioned by
their leading token with sampled splitters, sorted in their partition and compared with their neighbours; groups
cut by a partition's boundary are always looked at again. Where the bytes around an anchor are the same as before,
all of them repeat. Where only some agree, each run of ``window`` bytes is compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.llm.storage import stored, unused_name
from roomsense.llm.text_arrays import byte_sums, mixed, run_hashes, text_blocks
from roomsense.sources.tables import read_table

TOKEN_BYTES = 32

#: A place in a text is ``version << 48 | byte``; the version tells apart texts that share an id.
PLACE = (1 << 48) - 1


def anchored_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """For every stretch of runs of ``window`` bytes with one anchor: token, context, text number, first start, number.

    ``token`` hashes the bytes at the anchor and ``context`` all bytes of the stretch, with the anchor's place in them.
    """
    size = min(TOKEN_BYTES, window)
    if len(data) < window:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    sums, total = byte_sums(data), len(data) - size + 1
    tokens = run_hashes(sums, np.arange(total), np.arange(size, size + total))
    bits = np.uint64((1 << len(data).bit_length()) - 1)
    lowest = (tokens & ~bits) | np.arange(total, dtype=np.uint64)
    span, reach = window - size + 1, 1
    while 2 * reach <= span:
        lowest, reach = np.minimum(lowest[:-reach], lowest[reach:]), 2 * reach
    if span > reach:
        lowest = np.minimum(lowest[: reach - span], lowest[span - reach :])
    anchor = (lowest & bits).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    whole = np.arange(window, window + len(anchor)) <= offsets[text + 1]
    cut = np.ones(len(anchor), bool)
    cut[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first, ends = np.flatnonzero(cut & whole), np.flatnonzero(cut | ~whole)
    end = np.append(ends, len(anchor))[np.searchsorted(ends, first, "right")]
    context = mixed(run_hashes(sums, first, end - 1 + window) + (anchor[first] - first).astype(np.uint64))
    return tokens[anchor[first]], context, text[first], first - offsets[text[first]], end - first


def _same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a == b).all(axis=0)


def _compare_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted ``(token, context, doc_id, place, number)``: repeats of a context, and contexts that share a token.

    Only the first row of the current context is held. A context's first row is passed on (``open``) if the token
    has another context here or touches the partition's boundary.
    """
    held: np.ndarray | None = None  # the latest context's first row, and whether it has been passed on
    passed = False

    def out(rows: np.ndarray, is_open: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([*(pa.array(rows[i]) for i in (0, 2, 3, 4)), pa.array(is_open)], ["token", "doc_id", "place", "number", "open"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([c.to_numpy() for c in batch.columns])
        touches = held is None
        rows = rows if touches else np.concatenate([held[:, None], rows], axis=1)
        leads = np.ones(rows.shape[1], bool)
        leads[1:] = ~_same(rows[:2, 1:], rows[:2, :-1])
        lead = np.flatnonzero(leads)
        firsts = np.repeat(lead, np.diff(np.append(lead, len(leads))))
        repeats = ~_same(rows[2:4], rows[2:4][:, firsts])
        joined = rows[0, lead[1:]] == rows[0, lead[:-1]]
        shared = np.append(joined, False) | np.insert(joined, 0, touches or passed)
        if touches:
            shared |= rows[0, lead] == rows[0, 0]
        emit = shared.copy()
        emit[0] &= touches or not passed
        passed = bool(shared[-1]) or (len(lead) == 1 and passed)
        held = rows[:, lead[-1]]
        yield out(rows[:, repeats], np.zeros(repeats.sum(), bool))
        yield out(rows[:, lead[emit]], np.ones(emit.sum(), bool))
    if held is not None and not passed:
        yield out(held[:, None], np.ones(1, bool))


def _compare_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of ``(token, doc_id, place, runs)`` sorted by the first three: stretches of runs that an earlier row holds."""
    waiting: pa.Table | None = None

    def settle(table: pa.Table) -> pa.RecordBatch:
        runs = table["runs"].combine_chunks()
        number = runs.value_lengths().to_numpy()
        doc = np.repeat(table["doc_id"].to_numpy(), number)
        place = np.repeat(table["place"].to_numpy() - np.cumsum(number) + number, number) + np.arange(number.sum())
        _, first, same = np.unique(runs.flatten().to_numpy(), return_index=True, return_inverse=True)
        again = np.flatnonzero((doc != doc[first[same]]) | (place != place[first[same]]))
        start = np.ones(len(again), bool)
        start[1:] = (doc[again[1:]] != doc[again[:-1]]) | (place[again[1:]] != place[again[:-1]] + 1)
        at = np.flatnonzero(start)
        length = np.diff(np.append(at, len(again)))
        return pa.record_batch([pa.array(doc[again[at]]), pa.array(place[again[at]]), pa.array(length)], ["doc_id", "place", "number"])

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if waiting is None else pa.concat_tables([waiting, table])
        done = int(np.searchsorted(table["token"].to_numpy(), table["token"][-1].as_py()))
        waiting = table.slice(done)
        if done:
            yield settle(table.slice(0, done))
    if waiting is not None:
        yield settle(waiting)


def cut_repeated_passages(docs: DataFrame, *, window: int = 100, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Columns of these names are replaced.

    A byte of ``text`` in UTF-8 is removed if a run of ``window`` bytes that covers it also starts earlier: in a
    smaller ``doc_id``, or before in the same text. Runs are judged on the input, not on what is left, and never
    cross texts. ``kept`` holds the other bytes, which may end inside a character, unless ``whole_characters`` also
    removes the rest of every character that was cut; ``n_spans`` counts removed runs.
    Null texts are empty. Repeated rows are one document and are cut alike; rows without an id stay whole and
    remove nothing from others.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    columns = docs.columns
    added = [T.StructField("kept", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))]
    schema = T.StructType([*docs.schema, *added])
    doc_name, version_name, runs_name, stretches_name = (unused_name(docs, name) for name in ("doc", "version", "runs", "stretches"))
    docs = docs.withColumn(version_name, F.shiftleft(F.xxhash64("text").bitwiseAND(0x7FFF), 48))
    known = docs.where("doc_id is not null")

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(c).to_numpy() for c in ("doc_id", "version"))
            for first, _, data, offsets in text_blocks(batch.column("text")):
                token, context, text, start, number = anchored_runs(data, offsets, window)
                yield pa.record_batch(
                    [pa.array(x) for x in (token.view(np.int64), context.view(np.int64), ids[first + text], versions[first + text] + start, number)],
                    ["token", "context", "doc_id", "place", "number"],
                )

    texts = known.where("text is not null").select(F.col("doc_id").cast("long"), F.col(version_name).alias("version"), "text")
    found = texts.mapInArrow(anchors, "token long, context long, doc_id long, place long, number long")
    order = ["token", "context", "doc_id", "place"]
    found = found.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(found.mapInArrow(_compare_neighbours, "token long, doc_id long, place long, number long, open boolean"), "anchors")

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The hash of every run of ``window`` bytes in the stretches listed for each text."""
        for batch in batches:
            ids, versions = (batch.column(c).to_numpy() for c in (doc_name, version_name))
            for first, end, data, offsets in text_blocks(batch.column("text")):
                lists = batch.column(stretches_name).slice(first, end - first)
                token, place, number = (x.to_numpy() for x in lists.flatten().flatten())
                text = np.repeat(np.arange(end - first), lists.value_lengths().to_numpy())
                own = (place & ~PLACE) == versions[first + text]
                token, place, number, text = token[own], place[own], number[own], text[own]
                start = np.repeat((place & PLACE) + offsets[text] - np.cumsum(number) + number, number) + np.arange(number.sum())
                hashes = run_hashes(byte_sums(data), start, start + window).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.insert(number, 0, 0)), pa.int32()), pa.array(hashes))
                yield pa.record_batch([pa.array(token), pa.array(ids[first + text]), pa.array(place), lists], ["token", "doc_id", "place", "runs"])

    stretches = found.where("open").groupBy(F.col("doc_id").alias(doc_name)).agg(F.collect_list(F.struct("token", "place", "number")).alias(stretches_name))
    # With all their columns, the documents are moved once for this join and the last one.
    partial = known.join(stretches, F.col("doc_id") == F.col(doc_name)).mapInArrow(runs, "token long, doc_id long, place long, runs array<long>").repartition("token").sortWithinPartitions("token", "doc_id", "place")
    partial = partial.mapInArrow(_compare_runs, "doc_id long, place long, number long")
    removed = found.where("not open").select("doc_id", "place", "number").union(partial)
    removed = removed.groupBy(F.col("doc_id").alias(doc_name)).agg(F.collect_list(F.struct("place", "number")).alias(runs_name))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, version, spans in zip(batch.column("text"), batch.column(version_name).to_pylist(), batch.column(runs_name)):
                data = (text.as_py() or "").encode()
                spans = spans.values
                if spans is not None and len(spans):
                    place, number = (x.to_numpy() for x in spans.flatten())
                    own = (place & ~PLACE) == version
                    start, number = place[own] & PLACE, number[own]
                    depth = np.zeros(len(data) + 1, np.int32)
                    np.add.at(depth, start, 1)
                    np.add.at(depth, start + number + window - 1, -1)
                    gone, data = np.cumsum(depth)[:-1] > 0, np.frombuffer(data, np.uint8)
                    if whole_characters:
                        first = np.flatnonzero(data & 0xC0 != 0x80)
                        gone = np.repeat(np.logical_or.reduceat(gone, first), np.diff(first, append=len(data)))
                    kept.append(data[~gone].tobytes())
                    counts.append((len(data), int(gone.sum()), int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())))
                else:
                    kept.append(data)
                    counts.append((len(data), 0, 0))
            numbers = [pa.array(x, pa.int64()) for x in zip(*counts)] or [pa.array([], pa.int64())] * 3
            yield pa.record_batch([*(batch.column(c) for c in columns), pa.array(kept, pa.binary()), *numbers], [*columns, *(f.name for f in added)])

    cuttable = known.join(removed, F.col("doc_id") == F.col(doc_name), "left").drop(doc_name)
    cuttable = cuttable.unionByName(docs.where("doc_id is null").withColumn(runs_name, F.lit(None).cast(cuttable.schema[runs_name].dataType)))
    return cuttable.mapInArrow(cut, schema)


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of passages of 100 bytes or more leaves of every document."""
    cut = cut_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
