"""Held-out accuracy and odd texts of language identification."""

from zlib import crc32

from roomsense.llm.language_id import fit_language_model, identify_languages, language_report


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    rows = language_report(spark, folder).join(truth, "doc_id").collect()
    assert len(rows) == truth.count()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    measured = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == r.lang for r in measured) >= 0.98 * len(measured)


def test_odd_texts(spark, data_root):
    labelled = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    model = fit_language_model(labelled)
    assert 0 <= model.threshold <= 0.5
    text = labelled.where("lang = 'de'").first().text
    rows = [(1, None, 5), (2, "", 5), (3, "12 !? \n", 5), (4, text * 300, None), (None, text, 5), (6, "a", 5), (6, "a", 5), (7, "²³", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = identify_languages(docs, model).collect()
    assert [r.lang_pred for r in got[:5]] == ["und", "und", "und", "de", "de"] and got[7].lang_pred == "und"
    assert [r.rejected for r in got[:5]] == [True, True, True, False, False]
    assert got[5] == got[6] and got[5].lang_pred in model.languages and got[3].text == text * 300
    assert identify_languages(docs.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    for labelled in (docs, docs.limit(0)):
        found = identify_languages(docs, fit_language_model(labelled)).collect()
        assert [(r.lang_pred, r.score, r.rejected) for r in found] == [("und", 0.0, True)] * 2
