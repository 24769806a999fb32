"""Similar documents against a comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest

from roomsense.llm import similarity_join
from roomsense.llm.similarity_join import similar_documents, similarity_report


def expected(rows, width, percent):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    low = {d: d for d in sets}

    def root(d):
        while low[d] != d:
            d = low[d]
        return d

    holders = {}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)
    for a, b in {p for h in holders.values() for p in combinations(sorted(h), 2)}:
        common = len(sets[a] & sets[b])
        if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            a, b = sorted((root(a), root(b)))
            low[b] = a
    return sorted((d, len(s), root(d)) for d, s in sets.items())


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, similarity_report(spark, folder).collect())) == expected(rows, 4, 85)


@pytest.mark.parametrize("members", [256, 7])
def test_edited_copies_and_odd_rows(spark, monkeypatch, members):
    monkeypatch.setattr(similarity_join, "MEMBERS", members)
    monkeypatch.setattr(similarity_join, "QUERIES", 10)
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    base = [word() for _ in range(120)]
    texts = [None, "", " \n", "One two", "one  TWO\n", "É x", "é x", "a b c d e", "a b c d e f"]
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randrange(7)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 5 + [" ".join(word() for _ in range(30)) for _ in range(20)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, n int")
    assert sorted(map(tuple, similar_documents(docs).collect())) == expected(rows, 5, 80)


def test_repeated_rows_and_none(spark):
    docs = spark.createDataFrame([(None, "a b c"), (2, "a b c"), (2, "a b c"), (1, "a b c"), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, similar_documents(docs).collect()), key=str)
    assert got == sorted([(None, 1, None), (2, 1, 1), (2, 1, 1), (1, 1, 1), (None, 0, None)], key=str)
    assert similar_documents(docs.limit(0)).count() == 0
