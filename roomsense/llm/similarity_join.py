"""Join documents whose sets of word shingles are alike, by token unions of groups of documents.

Equal sets are joined first and compared once. A document can only match another if they share one of its
rarest shingles, so those are indexed; documents that share enough of them form groups, dealt into blocks.
For each block the union of its members' shingles bounds what a querying document can have in common with any
of them, and only blocks within the bound are opened and compared exactly. Blocks whose members are already
joined with the querying document are not asked.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.components import connected_components, star_links
from roomsense.llm.storage import stored
from roomsense.llm.text_arrays import shingle_sets, text_blocks
from roomsense.sources.tables import read_table

COUNTERS = 1 << 20
MEMBERS, QUERIES = 256, 1024
#: Rare shingles that two large matching sets must share; the more, the fewer sets are fetched and the longer the index.
COMMON = 8


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents hold a shingle of each hash prefix: a table of fixed size, summed over all documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                total += np.bincount(_counter(np.concatenate(shingle_sets(data, offsets, words))), minlength=COUNTERS).astype(np.uint32)
        yield pa.record_batch({"counts": pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(zlib.decompress(counts.as_py()), np.uint32)
        yield pa.record_batch({"counts": pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())})

    parts, sums = docs.rdd.getNumPartitions(), docs.select("text").mapInArrow(count, "counts binary")
    while parts > 8:
        parts = max(8, parts // 32)
        sums = sums.repartition(parts).mapInArrow(add, "counts binary")
    return sum((np.frombuffer(zlib.decompress(r.counts), np.uint32).astype(np.int64) for r in sums.collect()), np.zeros(COUNTERS, np.int64))


def _signature(shingles: np.ndarray) -> tuple[int, int, int]:
    mixed = shingles * (shingles | np.uint64(1))
    return len(shingles), int(shingles.sum(dtype=np.uint64).astype(np.int64)), int(np.bitwise_xor.reduce(mixed).astype(np.int64)) if len(mixed) else 0


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(np.concatenate(rows), pa.int64()))


def _join_block(table: pa.Table, percent: int) -> pa.Table:
    """Links that join what the exact comparison of querying documents with the block's members joins."""
    members, queries = table.filter(table["member"]), table.filter(table["asks"])
    empty = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    if not len(members) or not len(queries):
        return empty
    flat = lambda t: t["shingles"].combine_chunks().flatten().to_numpy().view(np.uint64)
    sizes, ids = pa.compute.list_value_length(members["shingles"]).to_numpy(), members["node"].to_numpy()
    union, place = np.unique(flat(members), return_inverse=True)
    holder = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(place, kind="stable")]
    held = np.bincount(place, minlength=len(union))
    first = np.cumsum(held) - held

    asked, askers = flat(queries), queries["node"].to_numpy()
    at = np.minimum(np.searchsorted(union, asked), len(union) - 1)
    known = union[at] == asked
    lengths = pa.compute.list_value_length(queries["shingles"]).to_numpy()
    ends = np.cumsum(lengths)
    common = np.concatenate([[0], np.cumsum(known)])
    bound = common[ends] - common[ends - lengths]
    left, right = [], []
    for q in np.flatnonzero(100 * bound >= percent * lengths):
        own = slice(ends[q] - lengths[q], ends[q])
        tokens = at[own][known[own]]
        n = held[tokens]
        rows = np.repeat(first[tokens] - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(holder[rows], minlength=len(sizes))
        matches = ids[100 * shared >= percent * (sizes + lengths[q] - shared)]
        right.append(matches)
        left.append(np.full(len(matches), askers[q]))
    if not left:
        return empty
    a, b = star_links(np.concatenate(left), np.concatenate(right))
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links(sent: DataFrame, percent: int) -> DataFrame:
    """Links found where ``sent(family, block, share, node, shingles, member, asks)`` brings documents together."""
    return sent.groupBy("family", "block", "share").applyInArrow(lambda table: _join_block(table, percent), "a long, b long")


def similar_documents(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    A document's set holds its distinct runs of ``words`` words, or all its words if they are fewer. Two documents
    link when 100 times their common shingles are at least ``percent`` times those of both; ``component_id`` is
    the smallest ``doc_id`` reachable over links. Texts that are null or without words have no shingles and link
    with nothing. Rows without an id have no component and take no part. No link is missed.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    frequencies = shingle_frequencies(docs, words)

    def rarest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each set's size and signature, and its rarest shingles: matching sets share ``COMMON`` of them, or as many as small sets must."""
        for batch in batches:
            for start, end, data, offsets in text_blocks(batch.column("text")):
                found, signatures = [], []
                for shingles in shingle_sets(data, offsets, words):
                    least = -(-percent * len(shingles) // 100)
                    order = np.argsort(frequencies[_counter(shingles)], kind="stable")
                    found.append(shingles[order[: len(shingles) - least + min(COMMON, least)]].view(np.int64))
                    signatures.append(_signature(shingles))
                n, k1, k2 = (pa.array(x, pa.int64()) for x in zip(*signatures))
                yield pa.record_batch([batch.column("doc_id").slice(start, end - start), n, k1, k2, _lists(found)], ["doc_id", "n", "k1", "k2", "rare"])

    marked = stored(docs.mapInArrow(rarest, "doc_id long, n long, k1 long, k2 long, rare array<long>"), "rare-shingles")
    known = marked.where("doc_id is not null and n > 0").groupBy("n", "k1", "k2")
    unique = stored(known.agg(F.min("doc_id").alias("node")), "unique-sets")

    index = known.agg(F.min("doc_id").alias("node"), F.any_value("rare").alias("rare")).select("node", F.explode("rare").alias("token")).repartition("token")
    shared = index.groupBy("token").agg(F.count("node").alias("holders"), F.min("node").alias("low"), F.max("node").alias("high"))
    index = stored(index.join(shared.where("low < high"), "token").select("node", "token", "holders"), "shared-shingles")
    least = lambda n: F.ceil(n * percent / 100)
    family = index.groupBy("node").agg(F.count("*").alias("common"), F.max_by("token", F.struct("holders", "token")).alias("family"))
    family = family.join(unique.select("node", "k1", F.least(F.lit(COMMON), least(least(F.col("n")))).alias("needed")), "node").where("common >= needed")
    blocks = family.groupBy("family").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("blocks"), (F.count("*") == 1).alias("alone"))
    family = family.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    family = family.select(F.col("node").alias("doc_id"), "k1", "needed", "family", "block", "blocks", "alone")

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_blocks(batch.column("text")):
                found, rows = shingle_sets(data, offsets, words), batch.slice(start, end - start)
                same = pa.array([_signature(s)[1] == k for s, k in zip(found, rows.column("k1").to_pylist())])
                kept = [rows.column(c) for c in ("doc_id", "needed", "family", "block", "blocks", "alone")]
                names = ["node", "needed", "family", "block", "blocks", "alone", "shingles"]
                yield pa.record_batch([*kept, _lists([s.view(np.int64) for s in found])], names).filter(same)

    # The same join at every size: what a small input would broadcast grows with the documents.
    texts = docs.join(family.hint("merge"), "doc_id").withColumn("version", F.xxhash64("text")).dropDuplicates(["doc_id", "k1", "version"])
    members = stored(texts.mapInArrow(sets, "node long, needed long, family long, block int, blocks int, alone boolean, shingles array<long>"), "groups")

    # Every block is compared with itself and the next one, both of about MEMBERS documents, so one task takes both.
    sent = lambda rows, block, member: rows.select("family", block.alias("block"), F.lit(0).alias("share"), "node", "shingles", F.lit(member).alias("member"), F.lit(True).alias("asks"))
    following = sent(members.where("blocks > 1"), F.pmod(F.col("block") + 1, "blocks"), False)
    links = stored(_links(sent(members.where("not alone"), F.col("block"), True).union(following), percent), "near-links")
    joined = members.drop("shingles").join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    joined = stored(joined, "joined")
    held = joined.groupBy("family", "block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    matrix = index.join(joined, "node").select("token", "family", "block").distinct().join(held, ["family", "block"])
    own = joined.select("node", "needed", "component", F.col("family").alias("own_family"), F.col("block").alias("own_block"))
    further = F.struct("own_family", "own_block") < F.struct(F.col("family").alias("own_family"), F.col("block").alias("own_block"))
    apart = (F.col("low") != F.col("component")) | (F.col("high") != F.col("component"))
    asking = index.select("token", "node").join(own, "node").join(matrix, "token").where(further & apart)
    asking = asking.groupBy("node", "needed", "family", "block").agg(F.count("*").alias("common")).where("common >= needed")
    asking = stored(asking.select("node", "family", "block"), "queries")
    shares = asking.groupBy("family", "block").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("shares"))
    share = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    asked = joined.join(shares, ["family", "block"]).select("node", "family", "block", share.alias("share"), F.lit(True).alias("member"))
    asking = asking.join(shares, ["family", "block"]).select("node", "family", "block", F.pmod(F.xxhash64("node"), "shares").cast("int").alias("share"), F.lit(False).alias("member"))
    # Places are stored before shingles are sent there: with their size known, all shingles are not shuffled for a few places.
    places = stored(asked.union(asking).distinct().withColumn("asks", ~F.col("member")), "places")
    sent = places.join(members.select("node", "shingles"), "node")
    # Stored on its own, so that no task runs two Python workers at once.
    links = links.union(stored(_links(sent, percent), "far-links"))

    groups = unique.join(connected_components(links), "node", "left")
    groups = groups.select("n", "k1", "k2", F.coalesce("component", "node").alias("component_id"))
    rows = marked.select("doc_id", "n", "k1", "k2").join(groups, ["n", "k1", "k2"], "left")
    return rows.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def similarity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree by 85 percent or more."""
    return similar_documents(read_table(spark, tables_dir, "documents"), words=4, percent=85)
