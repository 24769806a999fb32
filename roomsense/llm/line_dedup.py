"""Drop lines that many documents share, keeping each in one document.

Line keys are hashed, range-partitioned by (key, document, line) and sorted, so that a line shared by a third
of all documents spreads over several partitions. What the rest of the job sees of a text is one number per
line; the decision comes back as a bitmap per document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.storage import stored, unused_name
from roomsense.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _folded(text: Column) -> Column:
    """A-Z in lower case and every other letter as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def line_keep_bitmaps(docs: DataFrame, *, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``(doc_id, version, keep)`` of every document of ``docs(doc_id, text)`` that loses lines.

    A line's key is the line without blanks at either end and with A-Z in lower case. Keys of at least
    ``min_chars`` characters found in at least ``min_docs`` documents lose all their lines except in the
    largest ``doc_id``. ``keep`` maps i to a 64-bit word whose bit j tells whether line 64 i + j stays; words
    that are all ones are left out. ``version`` is the text's hash, which tells apart texts that share an id.
    Documents without an id or text take no part and lose nothing.
    """
    key = F.transform(
        _lines(_folded(F.col("text"))),
        lambda line: F.when(F.char_length(F.btrim(line, F.lit(BLANKS))) >= min_chars, F.xxhash64(F.btrim(line, F.lit(BLANKS)))),
    )
    known = docs.where("doc_id is not null and text is not null")
    keys = stored(known.select("doc_id", F.xxhash64("text").alias("version"), key.alias("keys")), "line-keys")
    found = keys.select("doc_id", "version", F.posexplode("keys").alias("line", "key")).where("key is not null")
    found = stored(found.repartitionByRange("key", "doc_id", "line").sortWithinPartitions("key", "doc_id", "line"), "lines")
    shared = found.groupBy("key").agg(F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper"))
    dropped = found.join(shared.where(F.col("holders") >= min_docs), "key").where("doc_id <> keeper")
    words = dropped.groupBy("doc_id", "version", F.shiftright("line", 6).alias("word")).agg(
        F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, line & 63)"))).alias("bits")
    )
    return words.groupBy("doc_id", "version").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def drop_shared_lines(docs: DataFrame, *, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with the lines that stay as ``text``, and ``n_lines`` and ``n_dropped`` (columns of these names are replaced).

    A null or empty text is one empty line; its ``text`` is then empty. Every input row gives one row.
    """
    docs = docs.drop("n_lines", "n_dropped")
    doc, version, keep, left = (unused_name(docs, name) for name in ("doc", "version", "keep", "left"))
    bitmaps = line_keep_bitmaps(docs, min_chars=min_chars, min_docs=min_docs).toDF(doc, version, keep)
    rows = docs.join(bitmaps, (docs.doc_id == F.col(doc)) & (F.xxhash64(docs.text) == F.col(version)), "left")
    stays = lambda line, i: F.getbit(F.coalesce(F.col(keep)[F.shiftright(i, 6)], F.lit(-1).cast("long")), i.bitwiseAND(63)) == 1
    lines = _lines(F.col("text"))
    kept = F.when(F.col(keep).isNull(), lines).otherwise(F.filter(lines, stays))
    rows = rows.withColumn(left, kept).withColumns({"n_lines": F.size(lines).cast("long"), "n_dropped": (F.size(lines) - F.size(left)).cast("long")})
    return rows.withColumn("text", F.array_join(left, "\n")).select(*docs.columns, "n_lines", "n_dropped")


def shared_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What line dedup takes from every document: line counts and the SHA-256 of the text that stays."""
    docs = drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
