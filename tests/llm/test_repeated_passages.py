"""Removal of repeated passages against a plain comparison of every run of bytes."""

import hashlib
import random

import pytest

from roomsense.llm.repeated_passages import cut_repeated_passages, repeated_passage_report


def expected(rows, window):
    """``rows``: (doc_id, text), one row an id."""
    first, out = {}, {}
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if first.setdefault(data[i : i + window], (doc, i)) != (doc, i):
                gone[i : i + window] = b"\1" * window
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc] = (len(data), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), kept)
    return out


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = {d: (*x[:3], hashlib.sha256(x[3]).hexdigest()) for d, x in expected(rows, 100).items()}
    assert {r[0]: tuple(r[1:]) for r in repeated_passage_report(spark, folder).collect()} == want


@pytest.mark.parametrize(("window", "letters"), [(12, "ab"), (40, "abcé"), (100, "ab \n")])
def test_small_alphabets(spark, window, letters):
    rng = random.Random(window)
    text = lambda n: "".join(rng.choices(letters, k=n))
    passages = [text(window + 30) for _ in range(4)] + ["a" * 3 * window, "ab" * window]
    rows = [(i, "".join(rng.choice([text(rng.randrange(60)), rng.choice(passages)]) for _ in range(rng.randrange(6)))) for i in rng.sample(range(999), 150)]
    rows += [(1000, None), (1001, ""), (1002, passages[0] * 300)]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, version int").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut_repeated_passages(docs, window=window).collect()}
    assert got == expected(rows, window)


def test_odd_rows(spark):
    long = "".join(random.Random(1).choices("abcdefgh", k=300))
    rows = [(None, long), (2, long), (2, long), (3, long[50:] + "x"), (3, "another text"), (None, None)]
    docs = spark.createDataFrame([(*r, "x", "y", "z", "v") for r in rows], "doc_id long, text string, stretches string, doc string, runs string, version string")
    assert cut_repeated_passages(docs).select("stretches", "doc", "runs", "version").distinct().collect() == [("x", "y", "z", "v")]
    got = sorted((str(r.doc_id), r.n_bytes, r.n_removed) for r in cut_repeated_passages(docs).collect())
    assert got == [("2", 300, 0), ("2", 300, 0), ("3", 12, 0), ("3", 251, 250), ("None", 0, 0), ("None", 300, 0)]
    assert cut_repeated_passages(docs.limit(0)).count() == 0
