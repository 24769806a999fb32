"""Search against the scores of every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from roomsense.llm import search as module
from roomsense.llm.search import search, search_report


def words(text):
    return Counter(re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def expected(docs, queries, k):
    docs = [(d, words(t)) for d, t in docs if d is not None]
    held, mean = Counter(w for _, c in docs for w in c), sum(c.total() for _, c in docs) / len(docs)
    out = {}
    for q, text in queries:
        scores = []
        for d, c in docs:
            s = sum(
                n * math.log(1 + (len(docs) - held[w] + 0.5) / (held[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean))
                for w, n in words(text).items() if w in c
            )
            if s:
                scores.append((-round(s, 6), d))
        out[q] = sorted(scores)[:k]
    return out


def ranked(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((-round(r.score, 6), r.doc_id))
    return out


@pytest.mark.parametrize("sizes", [(4096, 20_000, 64), (2, 37, 3)])
def test_whole_table(spark, data_root, monkeypatch, sizes):
    for name, size in zip(("QUERIES", "SHARD", "RUN"), sizes):
        monkeypatch.setattr(module, name, size)
    folder = f"{data_root}/sf0.01"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = expected(docs, [d for d in docs if d[0] % 100 == 0], 10)
    got = ranked(search_report(spark, folder).collect())
    assert {q: [s for s, _ in x] for q, x in got.items()} == {q: [s for s, _ in x] for q, x in want.items()}
    assert {q: sorted(x) for q, x in got.items()} == {q: sorted(x) for q, x in want.items()}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None), (3, ""), (None, "a"), (4, "A " * 5000), (5, "c")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a"), (2, None), (3, "zzz"), (None, "a"), (4, "c c")], "query_id long, text string")
    got = sorted((r.query_id, r["rank"], r.doc_id) for r in search(docs, queries, k=2).collect())
    assert got in ([(1, 1, 1), (1, 2, 1), (4, 1, 5)], [(1, 1, 4), (1, 2, 1), (4, 1, 5)])
    assert search(docs.limit(0), queries).count() == search(docs, queries.limit(0)).count() == 0


@pytest.mark.parametrize("frequent", [0, 8, 1024])
def test_scores_closer_than_single_precision(monkeypatch, frequent):
    monkeypatch.setattr(module, "FREQUENT", frequent)
    draw, docs, vocabulary = np.random.default_rng(5), 900, 40
    table = np.where(draw.random((docs, vocabulary)) < 0.3, 1 + draw.random((docs, vocabulary)) * 1e-9, 0)
    rows, words = np.nonzero(table)
    index = module.ShardIndex(np.arange(docs) * 3, words, rows, table[rows, words], vocabulary)
    queries = [(np.arange(start, vocabulary, 2), np.full(len(range(start, vocabulary, 2)), 2.0)) for start in (0, 1, 39)]
    for (asked, times), (ids, scores) in zip(queries, index.top(queries, 10), strict=True):
        exact = table[:, asked] @ times
        best = np.lexsort((np.arange(docs), -exact))[:10]
        assert ids.tolist() == (best * 3).tolist()
        assert scores == pytest.approx(exact[best], abs=1e-13)
