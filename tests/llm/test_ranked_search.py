"""Ranked search against the scores of every document for every query."""

import math
import re
from collections import Counter

import pytest

from roomsense.llm import ranked_search as module
from roomsense.llm.ranked_search import rank_documents, ranked_search_report


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text))


def expected(docs, queries, k):
    docs = [(d, words(t)) for d, t in docs if d is not None]
    number, length = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    held = Counter(w for _, c in docs for w in c)
    out = []
    for q, text in queries:
        asked, scores = words(text), []
        for d, c in docs:
            size = 25 + 75 * c.total() * number // max(length, 1)
            score = sum(
                n * math.floor(1000 * math.log((2 * number + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * size))
                for w, n in asked.items() if w in c
            )
            if score > 0:
                scores.append((-score, d))
        out += [(q, i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("table,sizes", [("sf0.01", {}), ("odd", {"COORDINATES": 7, "DOCUMENTS": 50, "LOOKUPS": 3, "BLOCK_BYTES": 2000})])
def test_whole_table(spark, data_root, monkeypatch, table, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(module, name, size)
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{data_root}/{table}/{name}.parquet").select(key, "text").collect()]
    got = sorted(map(tuple, ranked_search_report(spark, f"{data_root}/{table}").collect()))
    assert got == expected(read("documents", "doc_id"), read("benchmark", "item_id"), 10)


def test_odd_rows(spark):
    docs = [(1, "Fox-trot fox"), (2, None), (3, ""), (4, "fox " * 50_000), (5, "É¼ fox_den"), (6, "fox den"), (6, "fox den"), (7, "..."), (None, "fox")]
    queries = [(1, "FOX den den"), (2, None), (3, "zebra"), (4, "É¼"), (None, "fox")]
    d = spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, rank int")
    q = spark.createDataFrame([(*r, 0) for r in queries], "query_id long, text string, score int")
    for k in (1, 3, 20):
        got = sorted(map(tuple, rank_documents(d, q, k=k).collect()))
        assert got == expected(docs, [x for x in queries if x[0]], k)
    assert rank_documents(d.limit(0), q).count() == rank_documents(d, q.limit(0)).count() == 0
