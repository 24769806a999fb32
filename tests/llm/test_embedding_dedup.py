"""Vector groups against all cosines computed at once."""

import numpy as np

from roomsense.llm import embedding_dedup
from roomsense.llm.embedding_dedup import embedding_groups, embedding_report


def expected(ids, vectors, least=0.95):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    label = np.array(ids)
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == label).all():
            return {i: (i, int(n), int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(axis=1), label)}
        label = lower


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    want = expected(table.vec_id.tolist(), np.stack(table.embedding).astype(float))
    assert {r.vec_id: tuple(r) for r in embedding_report(spark, folder).collect()} == want


def test_crowded_and_even_spaces(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 32)
    rng = np.random.default_rng(1)
    crowd = rng.normal(size=4) + rng.normal(scale=0.3, size=(200, 4))
    vectors = np.concatenate([crowd, rng.normal(size=(300, 4)), crowd[:20] * 3])
    ids = rng.permutation(len(vectors)).tolist()
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>, copies int")
    assert {r.vec_id: tuple(r) for r in embedding_groups(frame).collect()} == expected(ids, vectors)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0, None]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [1.0]), (9, []), (None, [1.0, 0.0]), (10, [0.0, -1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted((tuple(r) for r in embedding_groups(frame).collect()), key=str)
    group = [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (8, 2, 1, False)]
    assert got == sorted(group + [(i, 0, i, True) for i in (3, 4, 5, 6, 7, 9, 10)] + [(None, 0, None, True)], key=str)
    assert embedding_groups(frame.limit(0)).count() == 0
