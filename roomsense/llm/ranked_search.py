"""Ranked lexical search of whole corpora in which short sketches of the documents decide what is scored.

What a document's words add to a score is folded into a sketch: every word has one of a fixed number of
coordinates, and each coordinate keeps the largest value of its words. Looking up a query's words in the sketch gives
an upper bound of the document's score. Documents are scored exactly from the highest bound on, until no bound
left reaches the k-th best score. Scores are whole numbers, so ranks do not depend on the order of sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.storage import stored
from roomsense.llm.text_arrays import text_blocks, word_hashes
from roomsense.sources.tables import read_table

#: Coordinates of a sketch, documents and words held at once, queries looked up at once, and bytes of a block of queries.
COORDINATES, DOCUMENTS, POSTINGS, LOOKUPS, BLOCK_BYTES = 1024, 8192, 4 << 20, 256, 16 << 20

#: Every ASCII character other than letters and digits separates words.
_GAPS = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The hashed words of runs of texts: the first text's number, the words, and where each text's words begin."""
    for first, _, data, offsets in text_blocks(texts):
        yield first, *word_hashes(_GAPS[data], offsets)


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _shards(batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of documents: ids, numbers of words, and (document, word, times) for the words in ``vocabulary``."""
    held: list[tuple[np.ndarray, ...]] = []
    documents = postings = 0
    done = lambda: tuple(np.concatenate(x) for x in zip(*held))
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for first, words, at in _words(batch.column("text")):
            lengths = np.diff(at)
            place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            known = vocabulary[place] == words
            row = np.repeat(np.arange(len(lengths)), lengths)[known]
            pair, times = np.unique(row * len(vocabulary) + place[known], return_counts=True)
            row, word = np.divmod(pair, len(vocabulary))
            if held and (documents + len(lengths) > DOCUMENTS or postings + len(pair) > POSTINGS):
                yield done()
                held, documents, postings = [], 0, 0
            held.append((ids[first : first + len(lengths)], lengths, row + documents, word, times))
            documents, postings = documents + len(lengths), postings + len(pair)
    if held:
        yield done()


class QueryBlock:
    """Some queries: their ids, and the place in the block's vocabulary and the repeats of each of their words."""

    def __init__(self, rows: pa.Table, k: int):
        self.ids, self.k = rows["query_id"].to_numpy(), k
        words = [np.array(w, np.int64).view(np.uint64) for w in rows["words"].to_pylist()]
        self.vocabulary = np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64)
        self.coordinate = (self.vocabulary % np.uint64(COORDINATES)).astype(np.int64)
        self.words = [np.searchsorted(self.vocabulary, w) for w in words]
        self.times = [np.array(t, np.int64) for t in rows["times"].to_pylist()]

    def weigh(self, documents: int, length: int, held: np.ndarray) -> None:
        """Takes the corpus' statistics: documents with words, their words, and the documents that hold each word."""
        self.documents, self.length = documents, length
        rarity = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()]
        self.weights = [np.array(rarity, np.int64)[w] * t for w, t in zip(self.words, self.times)]

    def impacts(self, lengths: np.ndarray, row: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What each word of each document adds to a score, before the word's weight."""
        size = np.array([25 + 75 * n * self.documents // max(self.length, 1) for n in lengths.tolist()], np.int64)
        return 1_000_000_000 * times // (1000 * times + 8 * size[row])

    def best(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(query id, document ids, scores)``: each query's best documents, equal scores by id."""
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(self.ids)
        weight = np.zeros(len(self.vocabulary), np.int64)
        for ids, lengths, row, word, times in _shards(batches, self.vocabulary):
            impact = self.impacts(lengths, row, times)
            sketches = np.zeros((COORDINATES, len(ids)))
            np.maximum.at(sketches, (self.coordinate[word], row), impact)
            start = np.searchsorted(row, np.arange(len(ids) + 1))
            start, size = start[:-1], np.diff(start)
            for first in range(0, len(self.ids), LOOKUPS):
                queries = range(first, min(first + LOOKUPS, len(self.ids)))
                lookup = np.zeros((len(queries), COORDINATES))
                for q in queries:
                    np.add.at(lookup[q - first], self.coordinate[self.words[q]], self.weights[q])
                # Sums of doubles may fall short of the whole numbers they stand for, by far less than this.
                for q, bound in zip(queries, lookup @ sketches * (1 + 1e-9)):
                    weight[self.words[q]] = self.weights[q]
                    found, scores = best[q]
                    least = scores[-1] if len(scores) == self.k else 1
                    order = np.flatnonzero(bound >= least)
                    order, at, step = order[np.argsort(-bound[order], kind="stable")], 0, 4 * self.k
                    while at < len(order) and bound[order[at]] >= least:
                        rows = order[at : at + step]
                        places = _ranges(start[rows], size[rows])
                        sums = np.append(0, np.cumsum(weight[word[places]] * impact[places]))
                        ends = np.cumsum(size[rows])
                        score = sums[ends] - sums[ends - size[rows]]
                        found, scores = np.append(found, ids[rows[score > 0]]), np.append(scores, score[score > 0])
                        kept = np.lexsort((found, -scores))[: self.k]
                        found, scores, at, step = found[kept], scores[kept], at + step, 2 * step
                        least = scores[-1] if len(scores) == self.k else 1
                    best[q] = found, scores
                    weight[self.words[q]] = 0
        for query, (found, scores) in zip(self.ids.tolist(), best):
            if len(found):
                yield query, found, scores


def _query_words(queries: DataFrame) -> DataFrame:
    """``(query_id, words, times, block)``: each query's distinct words, in blocks of bounded size (but for a longer query)."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            rows = []
            for first, words, at in _words(batch.column("text")):
                for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
                    word, times = np.unique(words[a:b], return_counts=True)
                    seen += 16 * len(word) + 16
                    rows.append((batch.column("query_id")[first + i].as_py(), word.view(np.int64), times, block + seen // BLOCK_BYTES))
            if rows:
                types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["query_id", "words", "times", "block"])

    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return queries.repartition(1 + size // BLOCK_BYTES).mapInArrow(split, "query_id long, words array<long>, times array<long>, block long")


def _search_block(docs: DataFrame, block: QueryBlock) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, length = np.zeros(len(block.vocabulary), np.int64), 0, 0
        for _, lengths, _, word, _ in _shards(batches, block.vocabulary):
            held += np.bincount(word, minlength=len(held))
            documents, length = documents + int((lengths > 0).sum()), length + int(lengths.sum())
        word = np.flatnonzero(held)
        yield pa.record_batch([pa.array(np.append(word, [-1, -2])), pa.array(np.append(held[word], [documents, length]))], ["word", "n"])

    totals = {r.word: r.n for r in docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    block.weigh(totals.get(-1, 0), totals.get(-2, 0), np.array([totals.get(w, 0) for w in range(len(block.vocabulary))], np.int64))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query, found, scores in block.best(batches):
            yield pa.record_batch([pa.array(np.full(len(found), query)), pa.array(found), pa.array(scores)], ["query_id", "doc_id", "score"])

    return docs.mapInArrow(find, "query_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, *, k: int = 10) -> DataFrame:
    """``(query_id, rank, doc_id, score)``: the ``k`` best of ``docs(doc_id, text)`` for each of ``queries(query_id, text)``.

    Words are runs of letters, digits and characters beyond ASCII in the whole text, with A-Z in lower case. Rare
    words and words repeated in a short document count more; a query's repeated words count each time. Equal
    scores go by ascending ``doc_id``. Documents that share no word with a query are not ranked, so a query may have
    fewer rows, or none. Null texts have no words. Rows without an id take no part; a repeated document is ranked as
    often as it occurs, and of queries with the same id the least text is asked.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    queries = queries.where("query_id is not null").groupBy(F.col("query_id").cast("long").alias("query_id")).agg(F.min("text").alias("text"))
    asked, ranked = stored(_query_words(queries), "query-words"), None
    for block in sorted(r.block for r in asked.select("block").distinct().collect()):
        held = QueryBlock(asked.where(F.col("block") == block).toArrow(), k)
        if len(held.vocabulary):
            found = stored(_search_block(docs, held), "ranked")
            ranked = found if ranked is None else ranked.union(found)
    if ranked is None:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def ranked_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to see what a benchmark has in common with the corpus."""
    items = read_table(spark, tables_dir, "benchmark").withColumnRenamed("item_id", "query_id")
    return rank_documents(read_table(spark, tables_dir, "documents"), items).withColumnRenamed("query_id", "item_id")
