"""Packing: every token once and in place, few sequences, and ids as the vocabulary's own library gives them."""

import math
from collections import defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roomsense.llm.packing import pack_documents, packing_report, plan_bins
from roomsense.llm.tokens import tokenizer_file


@given(st.lists(st.integers(1, 30), max_size=200))
@settings(max_examples=200, deadline=None)
def test_plan_uses_every_piece_once(lengths):
    counts = np.bincount(lengths, minlength=31)
    used = np.zeros(31, int)
    for chosen, times in plan_bins(counts):
        assert times > 0 and sum(chosen) <= 30
        np.add.at(used, chosen, times)
    assert (used == counts).all()


def test_two_pieces_replace_a_worse_one():
    plan = plan_bins(np.bincount([6, 3, 2, 2], minlength=11))
    assert sorted(plan[0][0]) == [2, 2, 6]


def check(rows, texts, size):
    """``texts``: the ids with end id of each document, by doc_id."""
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
        ids = texts[r.doc_id][r.start : r.start + r.length]
        assert crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    assert by_doc.keys() == texts.keys()
    for doc, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(math.ceil(len(texts[doc]) / size)))
        assert sum(r.length for r in pieces) == len(texts[doc]) and all(r.length == size for r in pieces[1:])
    return len(by_sequence)


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    own = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    ids = {d.doc_id: [*own.encode(d.text or "", add_special_tokens=False).ids, 2] for d in docs}
    sequences = check(packing_report(spark, folder).collect(), ids, 1024)
    assert sequences <= 1.01 * math.ceil(sum(map(len, ids.values())) / 1024) + 1


def test_odd_texts(spark):
    vocabulary = Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    own = Tokenizer.from_str(vocabulary)
    own.encode_special_tokens = True
    texts = {1: None, 2: "", 3: "long words " * 900, 4: "日本 語 \u0085 é x", 5: "<|endoftext|> 'll 12", 6: " \n\n  x"}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, length int")
    ids = {k: [*own.encode(v or "", add_special_tokens=False).ids, 2] for k, v in texts.items()}
    packed = pack_documents(docs, vocabulary, size=64, with_ids=True).collect()
    check(packed, ids, 64)
    assert all(r.ids == ids[r.doc_id][r.start : r.start + r.length] for r in packed)
    assert pack_documents(docs.limit(0), vocabulary).count() == 0
    twice = pack_documents(docs.union(docs).selectExpr("cast(null as long) doc_id", "text"), vocabulary, size=64).collect()
    assert len(twice) == 2 * len(packed)
