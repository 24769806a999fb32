"""Language identification: averaged subword embeddings, a linear softmax and a calibrated threshold.

A text is the average of one learned vector for each of its subwords: byte runs of two to four inside words,
with the blanks around words, hashed into a fixed number of rows. The model is fitted on a bounded sample of
labelled snippets on the Spark driver; predictions read whole texts where they lie.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.llm.text_arrays import text_blocks
from roomsense.sources.tables import read_table

UNDETERMINED = "und"
ROWS = 1 << 15
SIZES = (2, 3, 4)

#: Bytes that end a word: everything in ASCII but letters.
_BLANK = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """``weights[i]`` holds what a subword of each hash adds to the log-odds of language i."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float
    threshold: float


def _subwords(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed row of the subword that starts at each byte, and whether one starts there."""
    total = max(0, len(data) - size + 1)
    blank = _BLANK[data]
    data = np.where(blank, np.uint8(32), data)
    code, real = np.zeros(total, np.uint32), np.ones(total, bool)
    for i in range(size):
        code = (code << np.uint32(8)) | data[i : i + total]
        if 0 < i < size - 1:
            real &= ~blank[i : i + total]
    if size == 2:
        real &= ~(blank[:total] & blank[1:])
    for i in range(1, size):
        crossing = offsets[1:-1] - i
        real[crossing[(crossing >= 0) & (crossing < total)]] = False
    rows = ((code + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(32 - 15)
    return rows.astype(np.int32), real


def _scores(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Probability of each language (columns) for each text (rows)."""
    out = [np.zeros((0, len(model.languages)))]
    for _, _, data, offsets in text_blocks(pc.utf8_lower(texts)):
        odds, count = np.zeros((len(offsets) - 1, len(model.languages))), np.zeros(len(offsets) - 1)
        for size in SIZES:
            rows, real = _subwords(data, offsets, size)
            at = np.minimum(offsets, len(rows))
            sums = np.zeros(len(rows) + 1)
            np.cumsum(real, out=sums[1:])
            count += sums[at[1:]] - sums[at[:-1]]
            for i, weights in enumerate(model.weights):
                np.cumsum(weights[rows] * real, out=sums[1:])
                odds[:, i] += sums[at[1:]] - sums[at[:-1]]
        out.append(_softmax((odds / np.maximum(count, 1)[:, None] + model.bias) * model.sharpness))
    return np.concatenate(out)


def _softmax(odds: np.ndarray) -> np.ndarray:
    e = np.exp(odds - odds.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_language_model(labelled: DataFrame, *, per_language: int = 500, snippets: int = 4, width: int = 160, epochs: int = 8, misses: float = 0.001) -> LanguageModel:
    """Fits a model on ``labelled(doc_id, text, lang)``.

    The sample is bounded: about ``per_language`` documents of each language, chosen by hash, with ``snippets``
    runs of at most ``width`` characters from anywhere in each. A fifth of the sample is left out of the
    gradient steps; on it the probabilities are sharpened to fit, and the rejection threshold is set where at
    most the share ``misses`` of rightly named snippets falls below it, and never above 0.4. Rows without text or language are left out; if none is left, the model knows no language.
    """
    known = labelled.where("text is not null and lang is not null")
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, ROWS), np.float32), np.zeros(0), 1.0, 0.0)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])[F.col("lang")]
    chance = lambda *key: F.pmod(F.xxhash64("doc_id", *key), F.lit(1 << 20)) / (1 << 20)
    start = lambda i: (chance(F.lit(i)) * F.greatest(F.char_length("text") - width + 1, F.lit(1))).cast("int") + 1
    cut = F.array(*[F.substring(F.col("text"), start(i), F.lit(width)) for i in range(snippets)])
    sample = known.where(chance(F.lit("sample")) < share).select("lang", "doc_id", F.explode(F.array_distinct(cut)).alias("text"))
    sample = sample.toArrow().sort_by([("lang", "ascending"), ("doc_id", "ascending"), ("text", "ascending")])

    languages, rng = sorted(counts), np.random.default_rng(7)
    truth = np.searchsorted(np.array(languages), np.array(sample["lang"].to_pylist()))
    texts = sample["text"].combine_chunks()
    fitted = rng.random(len(truth)) < 0.8 if len(truth) >= 50 else np.ones(len(truth), bool)
    rows = []
    for _, _, data, offsets in text_blocks(pc.utf8_lower(texts)):
        found = [_subwords(data, offsets, size) for size in SIZES]
        rows += [np.concatenate([r[a:b][real[a:b]] for r, real in found]) for a, b in zip(offsets[:-1], offsets[1:])]

    width_of_vectors, classes = 16, len(languages)
    vectors = rng.uniform(-1, 1, (ROWS, width_of_vectors)) / width_of_vectors
    output, bias = np.zeros((width_of_vectors, classes)), np.zeros(classes)
    usable = np.flatnonzero(fitted & np.array([len(r) > 0 for r in rows], bool))
    for epoch in range(epochs):
        rate = 4.0 * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(usable), max(1, len(usable) // 32)):
            if not len(batch):
                continue
            sizes = np.array([len(rows[i]) for i in batch])
            flat, ends = np.concatenate([rows[i] for i in batch]), np.cumsum(sizes) - sizes
            mean = np.add.reduceat(vectors[flat], ends) / sizes[:, None]
            error = _softmax(mean @ output + bias)
            error[np.arange(len(batch)), truth[batch]] -= 1
            back = error @ output.T / sizes[:, None]
            output -= rate * mean.T @ error / len(batch)
            bias -= rate * 0.1 * error.mean(axis=0)
            np.add.at(vectors, flat, -rate * np.repeat(back, sizes, axis=0))

    model = LanguageModel(languages, np.ascontiguousarray((vectors @ output).T.astype(np.float32)), bias, 1.0, 0.0)
    held = np.flatnonzero(~fitted) if (~fitted).any() else np.arange(len(truth))
    odds = np.log(np.maximum(_scores(texts.take(pa.array(held)), model), 1e-300))
    loss = lambda s: -np.log(np.maximum(_softmax(odds * s)[np.arange(len(held)), truth[held]], 1e-12)).mean()
    sharpness = min(np.geomspace(0.25, 16, 25), key=loss)
    sure = _softmax(odds * sharpness)
    right = sure.max(axis=1)[sure.argmax(axis=1) == truth[held]]
    threshold = float(min(0.4, np.quantile(right, misses))) if len(right) else 0.0
    return LanguageModel(languages, model.weights, bias, float(sharpness), threshold)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its probability) and ``rejected`` (columns of these names are replaced).

    Only the whole ``text`` counts. A text that is null or has no letter is ``und`` with score 0 and rejected;
    others get the likeliest language, and are rejected where its probability is below the model's threshold. Under a
    model that knows no language every text is ``und``.
    """
    docs = docs.drop("lang_pred", "score", "rejected")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            texts = batch.column("text")
            worded = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            worded &= bool(model.languages)
            odds = _scores(texts, model) if model.languages else np.zeros((len(texts), 1))
            best = np.where(worded, odds.argmax(axis=1), len(model.languages))
            score = np.where(worded, odds.max(axis=1), 0.0)
            added = [pa.array(names[best], pa.string()), pa.array(score), pa.array(~worded | (score < model.threshold))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "lang_pred", "score", "rejected"])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])
    return docs.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels are kept for measuring; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from a model that learned on two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
