"""Write web pages as WARC archives and read archives of any size back in parallel.

Tasks cut archives at every ``WARC/1.1`` line and note where the record that would start there says it ends.
Such a line may also stand inside a payload, so only candidates on the chain of ends from the file's start are
records; runs of candidates that follow one another count as one link of the chain, and pointer jumping
resolves the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.storage import stored
from roomsense.session import run_folder
from roomsense.sources.tables import read_table

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
PAGE = "<urn:page:"
#: What revisit records say of themselves: their payload is that of the record they refer to.
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(name: str, value: Column) -> Column:
    """The header line, or nothing where the value is null; line breaks in a value are escaped."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_pages(pages: DataFrame, folder: str, *, least_bytes: int = 100) -> None:
    """Writes a record for each row of ``pages(page_id, url, html)`` to archives in the new folder ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest ``page_id`` is a
    ``response`` and the others are ``revisit`` records that name it and hold no payload. Null html is an
    empty payload. Repeated rows give repeated records.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    repeated = pages.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    repeated = repeated.where("copies > 1 and first is not null").select(F.unhex("digest").alias("key"), "first")
    # Stored, its size is known before the join, which then need not move the pages if it is small.
    pages = pages.join(stored(repeated, "repeated-pages"), F.unhex("digest") == F.col("key"), "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    name = lambda page: F.concat(F.lit(PAGE), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    block = F.concat(F.lit(HTTP + "\r\n"), F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(MAGIC),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", name(F.col("page_id"))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Refers-To", F.when(revisit, name(F.col("first")))),
        _header("WARC-Profile", F.when(revisit, PROFILE)),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
        block,
    )
    pages.select(record.alias("value")).write.option("lineSep", END).text(folder)


def _on_chain(candidates: DataFrame) -> DataFrame:
    """The rows of ``candidates(file, at, next)`` that the chain of ends from the file's start visits."""
    order = Window.partitionBy("file").orderBy("at")
    follows = F.lag("next").over(order).eqNullSafe(F.col("at"))
    skips = candidates.withColumn("after", F.lead("at").over(order)).where("next <> after").select("file", F.col("next").alias("at")).distinct()
    marked = candidates.join(skips.withColumn("entered", F.lit(True)), ["file", "at"], "left")
    marked = marked.withColumn("head", F.when(~follows | F.col("entered").isNotNull(), F.col("at")))
    marked = stored(marked.withColumn("head", F.last("head", ignorenulls=True).over(order)).drop("entered"), "chain")

    runs = marked.groupBy("file", "head").agg(F.max_by("next", "at").alias("next"))
    reached = stored(runs.where("head = 0").select("file", "head"), "reached")
    jumps, known = runs.where("next is not null"), -1
    while (now := reached.count()) > known:
        known = now
        ahead = reached.join(jumps, ["file", "head"]).select("file", F.col("next").alias("head"))
        reached = stored(reached.union(ahead.join(runs.select("file", "head"), ["file", "head"])).distinct(), "reached")
        further = jumps.select("file", F.col("head").alias("next"), F.col("next").alias("beyond"))
        jumps = stored(jumps.join(further, ["file", "next"]).select("file", "head", F.col("beyond").alias("next")), "jumps")
    return marked.join(reached, ["file", "head"]).drop("head")


def _header_value(name: str) -> Column:
    return F.nullif(F.regexp_extract("headers", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _block(value: str) -> Column:
    """The content that follows the headers in ``value``, as long as they say."""
    return F.substring(F.col(value).cast("binary"), F.octet_length("headers") + len(END) + 1, F.col("length").cast("int"))


def _payload(block: str) -> Column:
    head = F.octet_length(F.substring_index(F.col(block).cast("string"), END, 1))
    return F.substring(block, head + len(END) + 1, F.octet_length(block))


def _chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The archives cut at every magic line; ``k1`` and ``k2`` identify a chunk's content."""
    rows = spark.read.option("lineSep", MAGIC).text(folder).withColumn("headers", F.substring_index("value", END, 1))
    length = F.regexp_extract("headers", r"(?im)^Content-Length:[ \t]*(\d{1,18})[ \t]*\r?$", 1).try_cast("long")
    return rows.withColumns({"length": length, "k1": F.xxhash64("value"), "k2": F.xxhash64("value", F.lit(1))})


def _owned_chunks(chunks: DataFrame) -> DataFrame:
    """Every chunk that belongs to a record, with the record's offset and number of chunks, and measures of its payload."""
    size = len(MAGIC)
    spans = chunks.withColumn("block", _block("value")).withColumn("payload", _payload("block")).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"),
        "headers", "length", "k1", "k2", F.octet_length("value").alias("bytes"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
    )
    before = Window.partitionBy("file").orderBy("split", "row").rowsBetween(Window.unboundedPreceding, -1)
    spans = stored(spans, "archive-spans").withColumn("at", F.sum(F.col("bytes") + size).over(before) - size)
    spans = spans.withColumn("end", F.max(F.coalesce("at", F.lit(-size)) + size + F.col("bytes")).over(Window.partitionBy("file")))
    after = F.col("at") + size + F.octet_length("headers") + F.col("length") + 2 * len(END)
    spans = stored(spans.where("at is not null").withColumn("next", F.when(after <= F.col("end"), after)), "spans")

    records = _on_chain(spans.select("file", "at", "next")).where("next is not null").select("file", "at", F.col("at").alias("record"))
    owner = F.last("record", ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    owned = spans.join(records, ["file", "at"], "left").withColumn("record", owner).where("record is not null")
    return owned.withColumn("parts", F.count("*").over(Window.partitionBy("file", "record")))


def _joined_chunks(owned: DataFrame, chunks: DataFrame) -> DataFrame:
    """``(file, at, headers, block)`` of the records whose chunks are given."""
    wanted = chunks.select("k1", "k2", "value").join(owned.select("k1", "k2"), ["k1", "k2"], "left_semi").dropDuplicates(["k1", "k2"])
    texts = owned.select("file", "at", "record", "k1", "k2").join(wanted, ["k1", "k2"])
    pieces = F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"])
    records = texts.groupBy("file", "record").agg(F.array_join(pieces, MAGIC).alias("whole"))
    first = owned.where("at = record").select("file", "record", "headers", "length")
    return records.join(first, ["file", "record"]).select("file", F.col("record").alias("at"), "headers", _block("whole").alias("block"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """``(file, at, headers, block)`` of every record of the uncompressed archives in ``folder``.

    ``at`` is the record's byte offset, ``headers`` its header lines as text and ``block`` its content as bytes.
    Magic lines inside payloads are content. Reading of a file ends at the first record whose header cannot be
    read or whose content the file does not hold in full; files that do not start with a record give none.
    """
    chunks = _chunks(spark, folder)
    return _joined_chunks(_owned_chunks(chunks), chunks)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, url, payload_bytes, payload_digest, record_type, refers_to)`` of archived pages.

    Size and SHA-256 are measured on the payload read; those of a revisit are its response's. Only payloads that
    hold magic lines are put together again; all others are measured where they are read.
    """
    chunks = _chunks(spark, folder)
    owned = stored(_owned_chunks(chunks), "owned")
    cut = _joined_chunks(stored(owned.where("parts > 1"), "cut-records"), chunks).withColumn("payload", _payload("block"))
    cut = cut.select("headers", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"))
    page = lambda name: F.regexp_extract(F.coalesce(_header_value(name), F.lit("")), rf"^{PAGE}(-?\d+)>$", 1).try_cast("long")
    records = owned.where("parts = 1").select("headers", "payload_bytes", "payload_digest").union(cut).select(
        page("WARC-Record-ID").alias("page_id"), _header_value("WARC-Target-URI").alias("url"), "payload_bytes", "payload_digest",
        _header_value("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
    )
    records = stored(records, "archived-pages")
    responses = records.where("record_type <> 'revisit'")
    first = responses.where("page_id is not null").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(first, "refers_to", "left")
    return responses.union(revisits.select(responses.columns))


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page after a round trip through WARC archives."""
    folder = run_folder(spark, "warc")
    write_pages(read_table(spark, tables_dir, "pages"), folder)
    return read_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
