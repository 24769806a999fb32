"""Exact BM25 top-k search, shard by shard, under the statistics of all documents.

Queries go out in blocks of bounded number. Each task indexes its documents for the words of the block. A long query
holds most of the frequent words, so these are scored for many queries at once, as a product of matrices in single
precision; rarer words come from their postings. Maxima over runs of neighbouring documents then show which documents
can be among the best ``k``, and only those are scored again, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.storage import stored
from roomsense.llm.text_arrays import text_blocks, word_hashes
from roomsense.sources.tables import read_table

QUERIES, SHARD, RUN = 16_384, 20_000, 64
#: Queries scored at once, and the most words that go through matrices: those held by one document in ``SPREAD``.
TOGETHER, FREQUENT, SPREAD = 64, 1024, 16
#: More than single precision can change between two sums of ``FREQUENT`` scores.
SLACK = 2e-4
K1, B = 1.2, 0.75


def _word_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The distinct words of each text, how often each occurs, and the number of words."""
    for _, _, data, offsets in text_blocks(texts):
        words, at = word_hashes(data, offsets)
        for a, b in zip(at[:-1], at[1:]):
            yield *np.unique(words[a:b], return_counts=True), int(b - a)


def _postings(batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each shard of documents: ids, lengths, and (word, document, count) of the words in ``vocabulary``."""
    ids, lengths, words, rows, counts = [], [], [], [], []
    done = lambda: (np.array(ids), np.array(lengths), np.concatenate(words), np.concatenate(rows), np.concatenate(counts))
    for batch in batches:
        for doc, (found, times, length) in zip(batch.column("doc_id").to_pylist(), _word_counts(batch.column("text"))):
            at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
            known = vocabulary[at] == found
            words.append(at[known])
            counts.append(times[known])
            rows.append(np.full(known.sum(), len(ids)))
            ids.append(doc)
            lengths.append(length)
            if len(ids) == SHARD:
                yield done()
                for part in (ids, lengths, words, rows, counts):
                    part.clear()
    if ids:
        yield done()


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


class ShardIndex:
    """The scores that words give to the documents of one shard, by document and by word."""

    def __init__(self, ids: np.ndarray, words: np.ndarray, rows: np.ndarray, scores: np.ndarray, vocabulary: int):
        self.ids, self.words, self.scores = ids, words, scores
        self.start = np.searchsorted(rows, np.arange(len(ids) + 1))
        order = np.argsort(words, kind="stable")
        self.rows, self.rough = rows[order], scores[order].astype(np.float32)
        self.first = np.searchsorted(words[order], np.arange(vocabulary + 1))
        held = np.diff(self.first)
        frequent = np.argsort(-held, kind="stable")[:FREQUENT]
        frequent = frequent[held[frequent] * SPREAD > len(ids)]
        self.line = np.full(vocabulary, -1)
        self.line[frequent] = np.arange(len(frequent))
        self.table = np.zeros((len(frequent), len(ids)), np.float32)
        for line, word in zip(self.table, frequent):
            part = slice(self.first[word], self.first[word + 1])
            line[self.rows[part]] = self.rough[part]

    def top(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` best documents of each query; equal scores go to the smaller id."""
        weights = np.zeros((len(queries), len(self.table)), np.float32)
        for row, (words, times) in zip(weights, queries):
            line = self.line[words]
            row[line[line >= 0]] = times[line >= 0]
        asked = np.zeros(len(self.line))
        for near, (words, times) in zip(weights @ self.table, queries):
            rare = self.line[words] < 0
            start = self.first[words[rare]]
            size = self.first[words[rare] + 1] - start
            places = _ranges(start, size)
            near += np.bincount(self.rows[places], self.rough[places] * np.repeat(times[rare], size), minlength=len(near))
            asked[words] = times
            at = self._candidates(near, k)
            size = self.start[at + 1] - self.start[at]
            places = _ranges(self.start[at], size)
            score = np.bincount(np.repeat(np.arange(len(at)), size), self.scores[places] * asked[self.words[places]], minlength=len(at))
            asked[words] = 0
            best = np.lexsort((self.ids[at], -score))[:k]
            yield self.ids[at[best]], score[best]

    @staticmethod
    def _candidates(near: np.ndarray, k: int) -> np.ndarray:
        """Places of all documents whose exact score may be among the ``k`` best."""
        best = np.maximum.reduceat(near, np.arange(0, len(near), RUN))
        best = best if len(best) >= k else near
        least = np.partition(best, len(best) - k)[len(best) - k] * (1 - SLACK) if len(best) >= k else 0
        return np.flatnonzero((near >= least) & (near > 0))


def search(docs: DataFrame, queries: DataFrame, *, k: int = 10) -> DataFrame:
    """``(query_id, rank, doc_id, score)``: the ``k`` best of ``docs(doc_id, text)`` for each of ``queries(query_id, text)``.

    The whole texts count, as words with A-Z in lower case; a query's repeated words count as often as they occur.
    Fewer rows come back where fewer documents share a word with the query. Rows without an id take no part; a
    repeated document is found as often as it occurs.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    queries = queries.where("query_id is not null").select(F.col("query_id").cast("long"), "text").dropDuplicates(["query_id"])
    blocks, found = -(-queries.count() // QUERIES), []
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow()
        names = asked["query_id"].to_numpy()
        wanted = [(w, n) for w, n, _ in _word_counts(asked["text"])]
        vocabulary = np.unique(np.concatenate([w for w, _ in wanted])) if wanted else np.zeros(0, np.uint64)
        if len(vocabulary):
            wanted = [(np.searchsorted(vocabulary, w), n.astype(float)) for w, n in wanted]
            found.append(stored(_search_block(docs, names, wanted, vocabulary, k), "found"))
    if not found:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, names: np.ndarray, wanted: list, vocabulary: np.ndarray, k: int) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number, length = np.zeros(len(vocabulary), np.int64), 0, 0
        for ids, lengths, words, _, _ in _postings(batches, vocabulary):
            held += np.bincount(words, minlength=len(vocabulary))
            number, length = number + len(ids), length + int(lengths.sum())
        word = np.flatnonzero(held)
        yield pa.record_batch([pa.array(np.append(word, [-1, -2])), pa.array(np.append(held[word], [number, length]))], ["word", "n"])

    totals = docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    word, n = totals["word"].to_numpy(), totals["n"].to_numpy()
    documents, length = (int(n[word == x].sum()) for x in (-1, -2))
    held = np.zeros(len(vocabulary))
    held[word[word >= 0]] = n[word >= 0]
    rarity = np.log(1 + (documents - held + 0.5) / (held + 0.5))
    mean = max(length, 1) / max(documents, 1)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lengths, words, rows, counts in _postings(batches, vocabulary):
            scores = rarity[words] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[rows] / mean))
            index = ShardIndex(ids, words, rows, scores, len(vocabulary))
            for at in range(0, len(wanted), TOGETHER):
                found = list(index.top(wanted[at : at + TOGETHER], k))
                name = np.repeat(names[at : at + TOGETHER], [len(best) for best, _ in found])
                columns = [name, *(np.concatenate(column) for column in zip(*found))]
                yield pa.record_batch([pa.array(column) for column in columns], ["query_id", "doc_id", "score"])

    return docs.mapInArrow(find, "query_id long, doc_id long, score double")


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to every hundredth document, itself included."""
    docs = read_table(spark, tables_dir, "documents")
    return search(docs, docs.where("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text"))
