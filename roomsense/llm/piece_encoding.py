"""Encode texts as the best-scored sequence of vocabulary pieces, and decode them.

The best sequence is found by dynamic programming over maxima of sums. A giant text is cut into chunks: for every
number of characters by which a piece may reach over a chunk's start and end, a matrix holds the best score in
between. Such matrices combine associatively, so neighbours are joined in rounds until few are left of each text. On
the way back the rounds settle where pieces cross the chunks, and each chunk is traced back on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.storage import stored
from roomsense.llm.tokens import tokenizer_file
from roomsense.sources.tables import read_table

#: How many neighbouring matrices of a giant text are joined at once.
NEIGHBOURS = 32
#: What models write for a space.
SPACE = "▁"
WORD = re.compile(" *[^ \\n]+| +|\\n")
CACHED = 300_000
#: Words of more characters are encoded one by one.
SHORT_WORD = 64


@dataclass(frozen=True)
class Pieces:
    """``known`` maps a piece to its id and score; characters outside it become their UTF-8 bytes, from ``first_byte`` on.

    ``prefixes`` has every beginning of a piece, with id and score where it is itself one, else with nothing.
    The same beginnings are numbered from 1 on: ``steps`` has ``beginning << 21 | next character`` in order (0 is the
    empty one), ``reached`` the beginning that each leads to, ``ids`` (-1 if it is no piece) and ``scores`` its values.
    ``spelled`` has the UTF-8 bytes that the ids stand for, one after the other; those of id i start at ``spelled_at[i]``.
    """

    known: dict[str, tuple[int, float]]
    prefixes: dict[str, tuple[int, float] | tuple[()]]
    steps: np.ndarray
    reached: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    texts: list[str]
    spelled: np.ndarray
    spelled_at: np.ndarray
    first_byte: int
    longest: int
    unknown: float


def load_pieces(path: str) -> Pieces:
    """The vocabulary of a SentencePiece model with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    texts = [""] * size
    for i in plain:
        texts[i] = model.id_to_piece(i).replace(SPACE, " ")
    known = {texts[i]: (i, model.get_score(i)) for i in plain}
    lowest = min(score for _, score in known.values())
    first_byte = next(i for i in range(size) if model.is_byte(i))
    prefixes = {piece[:n]: () for piece in known for n in range(1, len(piece))} | known
    number = {text: i for i, text in enumerate(prefixes, 1)}
    steps = np.array([number.get(text[:-1], 0) << 21 | ord(text[-1]) for text in prefixes])
    order = np.argsort(steps)
    ids, scores = (np.array([none, *(value[i] if value else none for value in prefixes.values())]) for i, none in enumerate((-1, 0.0)))
    spelled = [text.encode() for text in texts]
    spelled[first_byte : first_byte + 256] = [bytes([b]) for b in range(256)]
    return Pieces(known, prefixes, np.append(steps[order], 1 << 62), np.append(order + 1, 0), ids, scores, texts, np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)]), first_byte, max(map(len, known)), lowest - 10)


def _led(text: str | None) -> str:
    """The text with the space that starts its first word."""
    return " " + text if text else ""


def best_ids(text: str, pieces: Pieces, start: int = 0, end: int | None = None) -> list[int]:
    """Ids of the best-scored pieces of ``text[start:end]``; of equal ones, that whose last pieces start first."""
    end = len(text) if end is None else end
    best, back, beginning = [0.0] + [-np.inf] * (end - start), [0] * (end - start + 1), pieces.prefixes.get
    for i in range(start, end):
        score = best[i - start]
        if not beginning(text[i]) and score + pieces.unknown > best[i + 1 - start]:
            best[i + 1 - start], back[i + 1 - start] = score + pieces.unknown, i
        for j in range(i + 1, end + 1):
            if (found := beginning(text[i:j])) is None:
                break
            if found and score + found[1] > best[j - start]:
                best[j - start], back[j - start] = score + found[1], i
    parts, at = [], end
    while at > start:
        piece = text[back[at - start] : at]
        found = pieces.known.get(piece)
        parts.append([found[0]] if found else [pieces.first_byte + b for b in piece.encode()])
        at = back[at - start]
    return [i for part in reversed(parts) for i in part]


def best_word_ids(words: list[str], pieces: Pieces) -> list[bytes]:
    """``best_ids`` of every word as 32-bit integers, found for all short words at once, one character of each at a time."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
    after = np.cumsum(lengths + 1) - 1
    first = after - lengths
    alone = lengths > SHORT_WORD
    inside = np.repeat(~alone, lengths + 1)
    inside[after] = False
    at, reached, found = np.flatnonzero(inside), 0, []
    for size in range(1, pieces.longest + 1):
        step = reached << 21 | codes[at + size - 1]
        slot = np.searchsorted(pieces.steps, step)
        hit = pieces.steps[slot] == step
        begun, reached = at[hit], pieces.reached[slot[hit]]
        piece = pieces.ids[reached] >= 0
        if size == 1:
            alone[np.searchsorted(after, np.concatenate([at[~hit], begun[~piece]]))] = True
        at = begun
        found.append((at[piece], at[piece] + size, reached[piece]))
    start, end, reached = map(np.concatenate, zip(*found))
    place = start - np.repeat(first, lengths + 1)[start]
    order = np.argsort(place.astype(np.uint8), kind="stable")
    start, end, reached = start[order], end[order], reached[order]
    scores = pieces.scores[reached]
    best, back = np.full(len(codes), -np.inf), np.zeros(len(codes), np.int64)
    best[first] = 0
    bounds = np.cumsum(np.bincount(place)).tolist()
    for a, b in zip([0, *bounds], bounds):
        total = best[start[a:b]] + scores[a:b]
        better = np.flatnonzero(total > best[end[a:b]])
        best[end[a:b][better]], back[end[a:b][better]] = total[better], better + a
    owner, counts, parts = np.flatnonzero(~alone & (lengths > 0)), np.zeros(len(words), np.int64), []
    reach = after[owner]
    while len(owner):
        last = back[reach]
        parts.append((owner, pieces.ids[reached[last]]))
        counts[owner] += 1
        going = start[last] > first[owner]
        owner, reach = owner[going], start[last][going]
    ends = np.cumsum(counts)
    ids = np.zeros(counts.sum(), "<i4")
    for i, (owner, part) in enumerate(parts, 1):
        ids[ends[owner] - i] = part
    data, ends = ids.tobytes(), (4 * ends).tolist()
    return [np.array(best_ids(word, pieces), "<i4").tobytes() if one else data[a:b] for word, one, a, b in zip(words, alone.tolist(), [0, *ends], ends)]


def crossing_scores(text: str, length: int, pieces: Pieces) -> np.ndarray:
    """``[a, b]``: the best score from character ``a`` to character ``length + b`` of ``text``, with no end in between.

    ``text`` is a chunk of ``length`` characters and as many of the next one as a piece can reach. A piece that
    ends past the chunk starts inside it.
    """
    reach = pieces.longest
    best = np.full((length + reach, reach), -np.inf)
    best[np.arange(reach), np.arange(reach)] = 0
    for i in range(length):
        if not pieces.prefixes.get(text[i]):
            np.maximum(best[i + 1], best[i] + pieces.unknown, out=best[i + 1])
        for j in range(i + 1, len(text) + 1):
            if (found := pieces.prefixes.get(text[i:j])) is None:
                break
            if found:
                np.maximum(best[j], best[i] + found[1], out=best[j])
    return best[length : length + reach].T


def join_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix of two neighbouring stretches: their best score over every place where a piece can cross."""
    return (left[:, :, None] + right[None]).max(axis=1)


def choose_crossings(matrices: list[np.ndarray], first: int = 0, over: int = 0) -> list[tuple[int, int]]:
    """For each stretch, how far the best sequence reaches over its start and its end.

    It reaches ``first`` characters over the start of them all and ``over`` characters over their end.
    """
    scores = [np.where(np.arange(len(matrices[0])) == first, 0.0, -np.inf)]
    for matrix in matrices:
        scores.append((scores[-1][:, None] + matrix).max(axis=0))
    crossings, end = [], over
    for before, matrix in zip(reversed(scores[:-1]), reversed(matrices)):
        start = int((before + matrix[:, end]).argmax())
        crossings.append((start, end))
        end = start
    return crossings[::-1]


def encode_texts(docs: DataFrame, pieces: Pieces, *, chunk: int = 200_000) -> DataFrame:
    """``(doc_id, text, ids)`` for every row of ``docs(doc_id, text)``.

    A space starts the word after it, and one is put before the text. Null and empty texts have no ids. Texts of
    more than ``chunk`` characters are encoded in parallel, with a sequence of the same score as in one piece.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    splits = not any(" " in piece.lstrip(" ") or "\n" in piece for piece in pieces.known)
    schema = "doc_id long, text string, ids array<int>"

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, bytes] = {}
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                rows = batch.slice(first, 200)
                texts = [WORD.findall(_led(text)) if splits else [_led(text)] for text in rows.column("text").to_pylist()]
                if len(seen) >= CACHED:
                    seen.clear()
                unseen = list(set(chain.from_iterable(texts)).difference(seen))
                seen.update(zip(unseen, best_word_ids(unseen, pieces)))
                found = [b"".join(map(seen.__getitem__, text)) for text in texts]
                ends = pa.array(np.cumsum([0, *map(len, found)]) // 4, pa.int32())
                yield pa.record_batch([*rows.columns, pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(found), "<i4")))], ["doc_id", "text", "ids"])

    short = docs.where(F.coalesce(F.char_length("text"), F.lit(0)) <= chunk).mapInArrow(encode, schema)
    giant = stored(docs.where(F.char_length("text") > chunk).withColumn("row", F.monotonically_increasing_id()), "giant-texts")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                text = _led(text.as_py())
                for i, at in enumerate(range(0, len(text), chunk)):
                    length = min(chunk, len(text) - at)
                    yield pa.record_batch([[row], pa.array([i], pa.int32()), pa.array([length], pa.int32()), [text[at : at + length + pieces.longest - 1]]], ["row", "chunk", "length", "part"])

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, i, length, text in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.record_batch([[row], pa.array([i], pa.int32()), [crossing_scores(text, length, pieces).ravel()]], ["row", "chunk", "scores"])

    def matrices(rows: pd.DataFrame) -> list[np.ndarray]:
        return [np.reshape(s, (pieces.longest, pieces.longest)) for s in rows.scores]

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        return pd.DataFrame({"row": rows.row[:1], "chunk": rows.chunk[:1] // NEIGHBOURS, "scores": [reduce(join_scores, matrices(rows)).ravel()]})

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        starts, ends = zip(*choose_crossings(matrices(rows), rows["first"].iloc[0], rows.over.iloc[0]))
        return pd.DataFrame({"row": rows.row, "chunk": rows.chunk, "first": starts, "over": ends})

    def trace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, i, length, text, first, over in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.record_batch([[row], pa.array([i], pa.int32()), pa.array([best_ids(text, pieces, first, length + over)], pa.list_(pa.int32()))], ["row", "chunk", "ids"])

    parts = stored(giant.select("row", "text").mapInArrow(cut, "row long, chunk int, length int, part string").repartition("row", "chunk"), "chunks")
    group = F.floor(F.col("chunk") / NEIGHBOURS).cast("int")
    rounds, last = [parts.mapInArrow(measure, "row long, chunk int, scores array<double>")], parts.agg(F.max("chunk")).first()[0] or 0
    while last >= NEIGHBOURS:
        rounds[-1] = stored(rounds[-1], "scores")
        rounds.append(rounds[-1].groupBy("row", group).applyInPandas(join, "row long, chunk int, scores array<double>"))
        last //= NEIGHBOURS
    known = rounds.pop().withColumns({"group": F.lit(0), "first": F.lit(0), "over": F.lit(0)})
    crossings = known.groupBy("row", "group").applyInPandas(settle, "row long, chunk int, first int, over int")
    for scores in reversed(rounds):
        known = scores.withColumn("group", group).join(crossings.withColumnRenamed("chunk", "group"), ["row", "group"])
        crossings = known.groupBy("row", "group").applyInPandas(settle, "row long, chunk int, first int, over int")
    traced = parts.join(crossings, ["row", "chunk"]).mapInArrow(trace, "row long, chunk int, ids array<int>")
    joined = traced.groupBy("row").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda x: x["ids"])).alias("ids"))
    return short.union(giant.join(joined, "row").select("doc_id", "text", "ids"))


def decode_ids(ids: Sequence[int] | np.ndarray, pieces: Pieces) -> str:
    """The text whose ids these are."""
    ids = np.asarray(ids, np.int64)
    first, lengths = pieces.spelled_at[ids], np.diff(pieces.spelled_at)[ids]
    places = np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)
    return pieces.spelled[places].tobytes().decode(errors="replace")[1:]


def encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and checksum of every document's ids, and whether they decode to its text."""
    pieces = load_pieces(tokenizer_file("piece_bpe_32k.model"))

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(x), crc32(x.values.to_numpy().astype("<u4").tobytes()), decode_ids(x.values.to_numpy(), pieces) == (t.as_py() or "")) for t, x in zip(batch.column("text"), batch.column("ids"))]
            n, crc, same = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(crc, pa.int64()), pa.array(same, pa.bool_())], ["doc_id", "n_ids", "ids_crc32", "round_trip"])

    return encode_texts(read_table(spark, tables_dir, "documents"), pieces).mapInArrow(check, "doc_id long, n_ids long, ids_crc32 long, round_trip boolean")
