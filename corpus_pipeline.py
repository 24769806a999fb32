"""Prepare a document table for language-model training, stage by stage.

Every stage takes the documents its predecessor kept and returns those it keeps, with the same columns; the last
one packs what is left into training sequences. ``run`` writes each stage's result before the next one starts.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.language_id import fit_language_model, identify_languages
from roomsense.llm.line_dedup import drop_shared_lines
from roomsense.llm.packing import pack_documents
from roomsense.llm.repeated_passages import cut_repeated_passages
from roomsense.llm.similarity_join import similar_documents
from roomsense.llm.storage import stored, unused_name
from roomsense.llm.tokens import tokenizer_file
from roomsense.sources.tables import read_table


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` counted again if it is one of them."""
    counted = docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in columns else docs
    return counted.select(columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter or too unclear go.

    Where no document has both text and ``lang``, nothing tells which languages are unclear, and only those without a
    letter go.
    """
    if docs.where("text is not null and lang is not null").isEmpty():
        return docs.where(F.col("text").rlike(r"\pL"))
    return identify_languages(docs, fit_language_model(docs)).where("not rejected").select(docs.columns)


def unshared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the long lines that three or more documents share and a later one keeps."""
    return _with_text(drop_shared_lines(docs), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree by 80 percent; documents without words or id stay."""
    first = similar_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    version = unused_name(docs, "version")
    kept = docs.join(first, "doc_id", "left_semi").withColumn(version, F.xxhash64("text")).dropDuplicates(["doc_id", version])
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without passages of 100 bytes or more that occur earlier; characters cut in two go as well."""
    return _with_text(cut_repeated_passages(docs, whole_characters=True).withColumn("text", F.col("kept").cast("string")), docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return pack_documents(docs, Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8"))


STAGES = [
    ("language identification", known_languages),
    ("line dedup", unshared_lines),
    ("near-duplicate documents", one_of_each_group),
    ("repeated passages", new_passages),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
