"""Exact round trips, and the same score whether a text is encoded whole or in chunks."""

import random

import numpy as np

from roomsense.llm.piece_encoding import NEIGHBOURS, best_ids, best_word_ids, decode_ids, encode_texts, encoding_report, join_scores, load_pieces
from roomsense.llm.tokens import tokenizer_file


def test_whole_table_decodes(spark, data_root):
    rows = encoding_report(spark, f"{data_root}/odd").collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/odd/documents.parquet").count() and all(r.round_trip for r in rows)


def test_chunks_and_odd_texts(spark):
    pieces = load_pieces(tokenizer_file("piece_bpe_32k.model"))
    rng = random.Random(2)
    texts = [None, "", " ", "  a  b ", "▁x ▁", "日本 😀\n\t", "\U0010ffff▁", "the international internationalization"]
    texts += ["".join(rng.choices(["the", "in", "tion", " ", "  ", "é", "▁", "😀", "a"], k=60)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] * 2, "doc_id long, text string, row int")
    score = lambda ids: sum(pieces.known[pieces.texts[i]][1] if pieces.texts[i] else 0 for i in ids)
    whole = {r.doc_id: r.ids for r in encode_texts(docs, pieces).collect()}
    cut = encode_texts(docs, pieces, chunk=40).collect()
    assert len(cut) == 2 * len(texts)
    for r in cut:
        assert decode_ids(r.ids, pieces) == decode_ids(whole[r.doc_id], pieces) == (r.text or "")
        assert score(r.ids) == score(whole[r.doc_id])
    assert encode_texts(docs.limit(0), pieces).count() == 0


def test_many_words_at_once_like_each_alone():
    pieces = load_pieces(tokenizer_file("piece_bpe_32k.model"))
    rng = random.Random(5)
    words = ["", " ", "the", "😀", "\n"] + ["".join(rng.choices([" the", "in", "tion", "é", "▁", "😀", "a", "ß", "日"], k=rng.randint(1, 40))) for _ in range(400)]
    assert [np.frombuffer(ids, "<i4").tolist() for ids in best_word_ids(words, pieces)] == [best_ids(word, pieces) for word in words]
    assert best_word_ids([], pieces) == []


def test_giant_text_of_many_chunks(spark):
    """An invented text of more chunks than are joined at once; joining in any order gives the same scores."""
    pieces = load_pieces(tokenizer_file("piece_bpe_32k.model"))
    text = "".join(random.Random(3).choices(["the", "in", "tion", " ", "é", "▁", "😀", "international"], k=900))
    assert len(text) > 40 * NEIGHBOURS
    docs = spark.createDataFrame([(1, text), (2, text[:100])], "doc_id long, text string")
    score = lambda ids: sum(pieces.known[pieces.texts[i]][1] if pieces.texts[i] else 0 for i in ids)
    whole, cut = ({r.doc_id: r.ids for r in encode_texts(docs, pieces, chunk=n).collect()} for n in (10**6, 40))
    for n, expected in ((1, text), (2, text[:100])):
        assert decode_ids(cut[n], pieces) == expected and score(cut[n]) == score(whole[n])
    a, b, c = np.random.default_rng(1).integers(-9, 0, (3, 4, 4)).astype(float)
    assert (join_scores(join_scores(a, b), c) == join_scores(a, join_scores(b, c))).all()
    assert join_scores(a, b)[1, 2] == max(a[1, k] + b[k, 2] for k in range(4))
