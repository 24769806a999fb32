"""Corpora as files of token ids from which single documents can be read.

A file follows the seekable zstandard format: independent frames, then a table of their sizes and checksums in a
skippable frame at the end. Any zstandard tool unpacks it to the plain ids of its documents, one after another.
One more skippable frame lists the documents, so a reader fetches and unpacks only the frames of those it wants.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.storage import stored
from roomsense.llm.tokens import tokenizer_file
from roomsense.llm.word_tokens import word_token_ids
from roomsense.session import run_folder
from roomsense.sources.tables import read_table

# The format's numbers: the kinds of the two skippable frames, the mark at a file's end and the flag for checksums.
DOCUMENTS_FRAME, TABLE_FRAME, TABLE_MARK, WITH_CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
_FOOTER = struct.Struct("<IBI")
_FRAME = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("end", "<i8")])

#: Bytes of ids in a frame at most (longer documents take several), and packed bytes fetched at once.
FRAME_BYTES, READ_BYTES = 4 << 20, 8 << 20

FILES_SCHEMA = "path string, first_doc long, last_doc long, documents long, ids long"


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _skippable(kind: int, content: bytes) -> bytes:
    return struct.pack("<II", kind, len(content)) + content


class TokenFileWriter:
    """Writes documents to an open file, one or more frames each."""

    def __init__(self, out):
        self.out, self.frames, self.documents, self.ids = out, [], [], 0
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int, ids: bytes) -> None:
        for first in range(0, len(ids), FRAME_BYTES):
            part = ids[first : first + FRAME_BYTES]
            packed = self.compressor.compress(part)
            self.out.write(packed)
            self.frames.append((len(packed), len(part), _checksum(part)))
        self.ids += len(ids) // 4
        self.documents.append((doc_id, self.ids))

    def close(self) -> None:
        listed = _skippable(DOCUMENTS_FRAME, np.array(self.documents, _DOCUMENT).tobytes())
        self.frames.append((len(listed), 0, _checksum(b"")))
        footer = _FOOTER.pack(len(self.frames), WITH_CHECKSUMS, TABLE_MARK)
        self.out.write(listed + _skippable(TABLE_FRAME, np.array(self.frames, _FRAME).tobytes() + footer))
        self.out.close()


def read_token_file(file, doc_ids: np.ndarray | None = None) -> Iterator[tuple[int, int, bytes]]:
    """``(doc_id, ids before it in the file, its ids)`` of the wanted documents of an open file, or of all of them.

    Raises ``ValueError`` if the file is incomplete or a frame does not match its checksum.
    """
    size = file.size()
    number, _, mark = _FOOTER.unpack(file.read_at(_FOOTER.size, size - _FOOTER.size)) if size >= _FOOTER.size else (0, 0, 0)
    if mark != TABLE_MARK:
        raise ValueError("not a complete token file")
    table_at = size - _FOOTER.size - number * _FRAME.itemsize
    frames = np.frombuffer(file.read_at(number * _FRAME.itemsize, table_at), _FRAME)
    packed_at = np.append(0, np.cumsum(frames["packed"], dtype=np.int64))
    unpacked_at = np.append(0, np.cumsum(frames["size"], dtype=np.int64))
    documents = np.frombuffer(file.read_at(int(frames["packed"][-1]) - 8, int(packed_at[-2]) + 8), _DOCUMENT)
    end = documents["end"]
    start = np.append(0, end[:-1])
    chosen = np.arange(len(documents)) if doc_ids is None else np.flatnonzero(np.isin(documents["doc_id"], doc_ids))
    first, last = np.searchsorted(unpacked_at, 4 * start[chosen]), np.searchsorted(unpacked_at, 4 * end[chosen])
    # Up to where the wanted frames follow one another without a gap.
    breaks = np.append(np.diff(chosen) > 1, True)[: len(chosen)]
    run_end = packed_at[last[breaks]][np.cumsum(breaks) - breaks]
    unpack, held, held_at = zstandard.ZstdDecompressor().decompress, b"", 0
    for i, a, b, run in zip(chosen, first, last, run_end.tolist()):
        parts = []
        for frame in range(a, b):
            at, stop = int(packed_at[frame]), int(packed_at[frame + 1])
            if not held_at <= at <= stop <= held_at + len(held):
                held, held_at = file.read_at(max(stop, min(at + READ_BYTES, run)) - at, at), at
            part = unpack(held[at - held_at : stop - held_at])
            if _checksum(part) != frames["checksum"][frame]:
                raise ValueError(f"frame {frame} is damaged")
            parts.append(part)
        yield int(documents["doc_id"][i]), int(start[i]), b"".join(parts)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, *, end_id: int = 2) -> DataFrame:
    """Writes the whole texts of ``docs(doc_id, text)`` to files in ``folder``, in ascending order of ``doc_id``.

    A document is its ids under ``vocabulary`` (a tokenizer file's content) and ``end_id``; a null text is empty.
    Repeated rows are written as often as they occur; rows without an id could not be asked for and are left out.
    Returns ``files(path, first_doc, last_doc, documents, ids)``. A task that runs again writes a file of its own,
    and only files in that table count. ``folder`` is a path or address that pyarrow can open on every executor.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        path, writer = f"{root}/ids-{uuid.uuid4().hex}.zst", None
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                for doc_id, ids in zip(rows.column(0).to_pylist(), word_token_ids(rows.column(1).to_pylist(), vocabulary)):
                    if writer is None:
                        system.create_dir(root)
                        writer = TokenFileWriter(system.open_output_stream(path, compression=None))
                    writer.add(doc_id, ids + end_id.to_bytes(4, "little"))
        if writer is not None:
            writer.close()
            done = writer.documents
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "first_doc": done[0][0], "last_doc": done[-1][0], "documents": len(done), "ids": writer.ids}]
            )

    ordered = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    return stored(ordered.sortWithinPartitions("doc_id").mapInArrow(write, FILES_SCHEMA), "token-files")


def read_documents(files: DataFrame, folder: str, doc_ids: Sequence[int] | None = None, *, with_ids: bool = True) -> DataFrame:
    """The documents in the ``files`` that :func:`write_token_files` returned, or only those that ``doc_ids`` names.

    Returns ``doc_id``, ``start`` (the ids of all documents before it), ``n_tokens``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), and ``ids`` unless told otherwise. Unknown ids are passed over. Files without
    wanted documents are not opened, and only frames of wanted documents are read.
    """
    wanted = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.to_pylist():
                if wanted is not None and not ((wanted >= file["first_doc"]) & (wanted <= file["last_doc"])).any():
                    continue
                rows, held = [], 0
                with system.open_input_file(file["path"]) as source:
                    for doc_id, start, ids in read_token_file(source, wanted):
                        row = (doc_id, file["before"] + start, len(ids) // 4, crc32(ids))
                        rows.append((*row, np.frombuffer(ids, "<i4")) if with_ids else row)
                        held += len(ids) * with_ids
                        if len(rows) == 10_000 or held > READ_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        arrays = [pa.array(c, pa.int64()) for c in columns[:4]] + [pa.array(c, pa.list_(pa.int32())) for c in columns[4:]]
        return pa.record_batch(arrays, names + ["ids"] * with_ids)

    # One row a file: small enough to be ordered in one task.
    before = F.coalesce(F.sum("ids").over(Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.withColumn("before", before)
    return placed.repartition(max(1, files.count())).mapInArrow(read, schema)


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document lies in the corpus of token ids, and a checksum of its ids, as read back from the files."""
    vocabulary = Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    folder = run_folder(spark, "tokens")
    files = write_token_files(read_table(spark, tables_dir, "documents"), folder, vocabulary)
    return read_documents(files, folder, with_ids=False)
