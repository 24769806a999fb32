"""Line dedup against a plain Python version."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from roomsense.llm.line_dedup import drop_shared_lines, shared_line_report

BLANKS = " \t\n\x0b\f\r"


def folded(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(rows):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(folded(line)) >= 20:
                holders[folded(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        lost = lambda k: doc is not None and len(holders.get(k, ())) >= 3 and doc != max(holders[k])
        kept = [x for x in lines if not lost(folded(x))]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_matches_plain_version(spark):
    a, b, e = "A line that is long enough", "ÉÉ une ligne partagée par tous", "éé une ligne partagée par tous"
    rows = [
        (1, f"{a}\nown\n{b}"), (2, f"  {a.upper()}\t\n\n{a}"), (3, f"{a}\n{e}\r"), (4, b), (5, f"{b}\n"), (5, f"{b}\n"),
        (6, None), (7, ""), (None, a), (8, "\n".join(["pad"] * 130 + [a] + ["tail"])), (9, "x\n" * 200 + a), (9, "short\nlines"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n_lines": F.lit(1), "keep": F.lit("x"), "key": F.lit(1), "doc": F.lit(2), "version": F.lit("v"), "left": F.lit(3)})
    got = drop_shared_lines(docs).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)
    assert drop_shared_lines(docs).select("keep", "key", "doc", "version", "left").distinct().collect() == [("x", 1, 2, "v", 3)]
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_report_over_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = sorted((d, n, x, hashlib.sha256(t.encode()).hexdigest()) for d, t, n, x in expected(rows))
    assert sorted(map(tuple, shared_line_report(spark, folder).collect())) == want
