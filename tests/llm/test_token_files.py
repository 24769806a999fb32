"""Token files: ids as the vocabulary's own library gives them, in order, readable one by one and by any zstandard tool."""

from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
import zstandard
from pyarrow import fs
from tokenizers import Tokenizer

from roomsense.llm import token_files
from roomsense.llm.token_files import read_documents, token_file_report, write_token_files
from roomsense.llm.tokens import tokenizer_file
from roomsense.session import run_folder

VOCABULARY = "word_bpe_49k.json"


def plain_ids(texts, end_id=2):
    own = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    own.encode_special_tokens = True
    return [np.array([*own.encode(t or "", add_special_tokens=False).ids, end_id], "<u4") for t in texts]


def expected(docs):
    rows, start = [], 0
    docs = sorted(docs)
    for (doc_id, _), ids in zip(docs, plain_ids([t for _, t in docs])):
        rows.append((doc_id, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    return rows


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, table):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/{table}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, token_file_report(spark, f"{data_root}/{table}").collect())) == expected(docs)


def vocabulary():
    return Path(tokenizer_file(VOCABULARY)).read_text(encoding="utf-8")


# Made-up texts: special tokens, letters that change length in lower case, marks that compose, rare blanks, long runs.
ODD = ["", "It's <|endoftext|> ¼ DON'T!!", "İstanbul ΣΑΣ é K ² 日本\u0085x y", "a" * 70_000, "word, " * 40_000, " \n\t ", "'s''s 12 3½"]


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_BYTES", 4000)
    rows = [(10 * i, t, "x") for i, t in enumerate(ODD)] + [(5, None, "x"), (-3, "below zero", "x"), (7, "twice", "x"), (7, "twice", "x")]
    docs = spark.createDataFrame([*rows, (None, "no id", "x")], "doc_id long, text string, ids string")
    folder = run_folder(spark, "tokens")
    files = write_token_files(docs, folder, vocabulary())
    want = expected([r[:2] for r in rows if r[0] != 7] + [(7, "twice")] * 2)
    got = sorted(read_documents(files, folder).collect())
    assert [tuple(r)[:4] for r in got] == want
    assert all(crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in got)
    chosen = sorted(tuple(r) for r in read_documents(files, folder, [30, 7, 999, 10], with_ids=False).collect())
    assert chosen == [r for r in want if r[0] in (7, 10, 30)]

    plain = b""
    for file in sorted(files.collect(), key=lambda f: f.first_doc):
        plain += zstandard.ZstdDecompressor().stream_reader(Path(file.path).read_bytes(), read_across_frames=True).read()
    assert len(plain) == 4 * sum(r[2] for r in want)
    assert write_token_files(docs.limit(0), folder, vocabulary()).count() == 0
    assert read_documents(files.limit(0), folder).count() == 0


class Counted:
    """An open file that counts the bytes read from it."""

    def __init__(self, file):
        self.file, self.size, self.read = file, file.size, 0

    def read_at(self, n, at):
        self.read += n
        return self.file.read_at(n, at)


def test_one_document_is_read_alone_and_damage_is_found(tmp_path):
    path, rng = str(tmp_path / "ids.zst"), np.random.default_rng(0)
    texts = {i: rng.integers(0, 50_000, 2000).astype("<u4").tobytes() for i in range(500)}
    system = fs.LocalFileSystem()
    writer = token_files.TokenFileWriter(system.open_output_stream(path, compression=None))
    for i, ids in texts.items():
        writer.add(i, ids)
    writer.close()
    file = Counted(system.open_input_file(path))
    assert list(token_files.read_token_file(file, np.array([123]))) == [(123, 123 * 2000, texts[123])]
    assert file.read < file.size() / 50
    assert [(i, ids) for i, _, ids in token_files.read_token_file(file)] == list(texts.items())

    data = bytearray(Path(path).read_bytes())
    data[len(data) // 2] ^= 1
    Path(path).write_bytes(data)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(token_files.read_token_file(system.open_input_file(path)))
    Path(path).write_bytes(data[:-100])
    with pytest.raises(ValueError):
        list(token_files.read_token_file(system.open_input_file(path)))
