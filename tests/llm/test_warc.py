"""Archive round trips, with archives inside payloads and records cut across many splits."""

import hashlib
import uuid
from collections import defaultdict

from roomsense.llm.warc import END, HTTP, MAGIC, archive_report, read_pages, read_records, write_pages
from roomsense.session import run_folder


def expected(rows):
    groups = defaultdict(list)
    for page, html in rows:
        groups[html or ""].append(page)
    out = []
    for page, html in rows:
        payload = (html or "").encode()
        known = [p for p in groups[html or ""] if p is not None]
        first = min(known) if known and len(payload) >= 100 and len(groups[html or ""]) > 1 else page
        digest = hashlib.sha256(payload).hexdigest()
        out.append((page, len(payload), digest, "response" if page == first else "revisit", None if page == first else first))
    return sorted(out, key=str)


def test_whole_table(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()]
        assert sorted(map(tuple, archive_report(spark, folder).collect()), key=str) == expected(rows)


def test_magic_inside_payloads(spark):
    inner = f"{MAGIC}WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc"
    rows = [(1, "x" * 120), (2, "x" * 120), (3, inner), (4, inner + END), (5, inner + END + MAGIC + "Content-Length: 9" + END), (6, MAGIC), (7, None), (8, "é" * 70 + MAGIC * 5), (None, "x" * 120), (9, END), (9, END), (10, MAGIC + "y" * 5000)]
    pages = spark.createDataFrame([(p, f"http://h/{p}\r\nX: y", h, 0) for p, h in rows], "page_id long, url string, html string, digest int")
    folder = run_folder(spark, "warc-test")
    write_pages(pages.coalesce(1), folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        read = read_pages(spark, folder).collect()
        blocks = [r.block.decode() for r in read_records(spark, folder).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read), key=str) == expected(rows)
    assert sorted(blocks) == sorted(HTTP + "\r\n" + ("" if p in (None, 2) else h or "") for p, h in rows)
    assert all(r.url == f"http://h/{r.page_id}%0D%0AX: y" for r in read)


def test_broken_archives(spark):
    record = lambda text, length=None: f"{MAGIC}WARC-Type: response\r\nContent-Length: {length or len(text)}{END}{text}{END}"
    folder = run_folder(spark, "warc-test")
    archives = [record("one") + record("two") + record("cut off", 900), "junk" + record("three"), record("four") + MAGIC + "no length" + END + record("five")]
    spark.createDataFrame([(a,) for a in archives], "value string").repartition(3).write.option("lineSep", uuid.uuid4().hex).text(folder)
    got = {r.block.decode() for r in read_records(spark, folder).collect()}
    assert {"one", "two", "four"} == got


def test_no_pages(spark):
    folder = run_folder(spark, "warc-test")
    write_pages(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_pages(spark, folder).count() == 0
