"""The stages in a row: what each one keeps, and odd and empty inputs."""

import corpus_pipeline
from roomsense.llm.storage import stored


def test_stages(spark, data_root):
    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns, counts = docs.columns, [docs.count()]
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stored(stage(spark, docs, folder), "stage-test")
            assert docs.columns == columns
            assert docs.where("n_chars <> char_length(text)").count() == 0
            counts.append(docs.count())
        assert counts[1] >= 0.95 * counts[0] and counts[1] == counts[2] > counts[3] == counts[4]
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert packed.select("doc_id").distinct().count() == counts[4]


def test_columns_with_names_used_inside(spark):
    """Invented copies, with columns named like those that the stages work with."""
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(i, text, "keep", "version") for i in (1, 2)], "doc_id long, text string, _version string, version string")
    got = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert got == [(1, text, "keep", "version")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_documents_without_letters_go_without_labels(spark):
    rows = [(1, "12 + 3", None), (2, "", None), (3, None, "en"), (4, "4 日", None), (5, "word", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()} == {4, 5}


def test_cut_characters_go_and_others_stay(spark):
    """Invented texts with a replacement character of their own; é shares its last byte with ũ and its first with è."""
    passage = "".join(chr(97 + i * i % 23) for i in range(120))
    rows = [(1, f"é{passage}é", None), (2, f"\ufffd one ũ{passage}è two \ufffd", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.text for r in corpus_pipeline.new_passages(spark, docs, "").collect()}
    assert got == {1: rows[0][1], 2: "\ufffd one  two \ufffd"}
