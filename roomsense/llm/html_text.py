"""Main text of web pages, by wrappers inferred from the pages of each host.

A page becomes a stream of texts, each named by the elements around it, without what surrounds an article. The
streams of a host are aligned one after another into a union-free expression: text that stays the same belongs to the
template, text that differs is a slot, what only some pages have becomes optional, and what recurs becomes a repeated
group. Every page is then read without the text of the template.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.storage import stored
from roomsense.sources.tables import read_table

#: Comments, elements whose content is not text, tags, and declarations.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|textarea|math|canvas)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?>[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?][^>]*+>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

CONTAINERS = frozenset("article aside body button details dialog div dl fieldset figure footer form head header main menu nav ol section select table title ul".split())
BLOCKS = CONTAINERS | frozenset("address blockquote caption center dd dt figcaption h1 h2 h3 h4 h5 h6 hr html legend li option p pre summary tbody td tfoot th thead tr".split())
#: Elements and words in class, id and role that mark what surrounds an article.
ASIDE_ELEMENTS = frozenset("aside button dialog footer form head header menu nav select title".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted "
    "related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that make a class name tell what an element has or allows, as in ``with-sidebar`` and ``comments-open``.
STATE_WORDS = frozenset("closed disabled enabled has no open with without".split())
ARTICLE_ELEMENTS = frozenset(("article", "main"))


def _label(tag: str, attributes: str) -> str:
    """The element's name and the words of its class, id and role.

    ``+`` marks an article. ``-`` marks what surrounds one, ``~`` what does so by one of several names, and ``^`` what does
    so by a part of a name only.
    """
    if tag in ("body", "html"):
        return tag
    names = [name for m in _NAMES.finditer(attributes) for name in "".join(x or "" for x in m.groups()).split()] if attributes.strip() else []
    told = [{w.lower() for w in _WORDS.findall(name)} for name in names]
    words = set().union(*told)
    label = ".".join([tag, *sorted(words)])
    if tag in ASIDE_ELEMENTS or _HIDDEN.search(attributes):
        return f"{label}-"
    if tag in ARTICLE_ELEMENTS:
        return f"{label}+"
    named = [x for x in told if x & ASIDE_WORDS and not x & STATE_WORDS]
    if not named:
        return label
    return label + ("^" if all(x - ASIDE_WORDS for x in named) else "~" if words - ASIDE_WORDS else "-")


def text_slots(html: str) -> list[tuple[str, str]]:
    """``(path, text)`` of every block with text, in page order; ``path`` names the elements around it."""
    open_tags, slots, parts, block, end = [], [], [], "", 0

    def close() -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            slots.append(("/".join([*(label for _, label in open_tags), block]), text))
        parts.clear()

    for mark in _MARKUP.finditer(html):
        parts.append(html[end : mark.start()])
        end, tag = mark.end(), (mark[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        close()
        block = ""
        if mark[2]:
            at = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if at is not None:
                del open_tags[at:]
        elif tag in CONTAINERS:
            if tag == "body":
                open_tags.clear()
            if not mark[4].endswith("/"):
                open_tags.append((tag, _label(tag, mark[4])))
        else:
            block = _label(tag, mark[4])
    parts.append(html[end:])
    close()
    return slots


def _surrounding(path: str, around: frozenset[str] | set[str] = frozenset()) -> bool:
    """True for text beside an article; elements ``around`` it do not count.

    A heading group inside an article belongs to it, and so does an element of which only a part of a name speaks against it.
    """
    labels = path.split("/")
    inside = next((i for i, x in enumerate(labels) if x.endswith("+")), len(labels))
    return any(
        x.endswith(("-", "~", "^"))
        and not (i > inside and (x.startswith("header") or x.endswith("^")))
        and not (x.endswith(("~", "^")) and "/".join(labels[: i + 1]) in around)
        for i, x in enumerate(labels)
    )


def _outermost(path: str) -> str:
    """The path down to the first element marked ``~`` or ``^``."""
    labels = path.split("/")
    return "/".join(labels[: next((i + 1 for i, x in enumerate(labels) if x.endswith(("~", "^"))), 0)])


def own_slots(slots: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The slots of one page that can hold its article: those in its article elements, or all that surround none.

    An element named by a word for surroundings and others is not one if the page's only main heading or only text is in it.
    """
    own = [slot for slot in slots if not _surrounding(slot[0])]
    heads = [path for path, _ in slots if re.split(r"[.~^+-]", path.rsplit("/", 1)[-1])[0] == "h1"]
    if not own or heads and all(map(_surrounding, heads)):
        around = {_outermost(path) for path in (heads or (path for path, _ in slots))}
        own = [slot for slot in slots if not _surrounding(slot[0], around)]
    return [slot for slot in own if "+" in slot[0]] or own


#: What follows an item of an expression: repeated, optional, and the same text on several pages.
MARKS = "*?!"


def _marked(name: str, *items: str) -> str:
    """``name`` with the marks that any of ``items`` has."""
    marks = {mark for x in items for mark in x[len(x.rstrip(MARKS)) :]}
    return name + "".join(mark for mark in MARKS if mark in marks)


def fold(outline: list[str]) -> list[str]:
    """The outline with each directly repeated group of up to four slots written once, its slots marked ``*``."""
    for size in range(1, 5):
        out: list[str] = []
        for slot in outline:
            out.append(slot)
            group = [x.rstrip(MARKS) for x in out[-2 * size :]]
            if len(group) == 2 * size and group[:size] == group[size:]:
                pairs = list(zip(group, out[-2 * size : -size], out[-size:]))
                del out[-size:]
                out[-size:] = [_marked(name, "*", x if "?" in y[len(name) :] else x.replace("?", ""), y.replace("?", "")) for name, x, y in pairs]
        outline = out
    return outline


def align(wrapper: list[str], other: list[str]) -> list[str]:
    """The union-free expression of both.

    An item is a slot, or a slot and ``=`` with the digest of its text. A text that both have is kept and marked ``!``,
    differing texts in the same place become a slot, and what one of them lacks becomes optional (``?``).
    """
    names = [[x.rstrip(MARKS) for x in side] for side in (wrapper, other)]
    out = []
    for kind, a, b, c, d in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_marked(n, x, y, "!" * ("=" in n)) for n, x, y in zip(names[0][a:b], wrapper[a:b], other[c:d])]
            continue
        runs = [[(path, list(run)) for path, run in groupby(side, lambda x: x.rstrip(MARKS).split("=")[0])] for side in (wrapper[a:b], other[c:d])]
        for same, i, j, k, m in SequenceMatcher(None, *([path for path, _ in side] for side in runs), autojunk=False).get_opcodes():
            if same == "equal":
                for (path, x), (_, y) in zip(runs[0][i:j], runs[1][k:m]):
                    optional = any(all("?" in item[-3:] for item in side) for side in (x, y))
                    repeated = max(len(x), len(y)) > 1 or any(item.rstrip("?!").endswith("*") for item in x + y)
                    out.append(path + "*" * repeated + "?" * optional)
            else:
                out += [_marked(x.rstrip(MARKS), x, "?") for _, run in runs[0][i:j] + runs[1][k:m] for x in run]
    return fold(out) if len(out) > len(wrapper) else out


def in_article(path: str) -> bool:
    """True inside an ``article`` element, where all text is the article's, however many pages share it."""
    return any(x.startswith("article") and x.endswith("+") for x in path.split("/"))


def _place(path: str) -> str:
    """The path down to the innermost article or element with a class, id or role."""
    labels = path.split("/")
    return "/".join(labels[: max((i + 1 for i, x in enumerate(labels) if "." in x or x.endswith("+")), default=0)])


def template_texts(wrapper: list[str]) -> list[str]:
    """The texts of the expression that belong to the template.

    These are the texts that several pages share in an element where no text differs, and, outside article elements,
    those that every page has.
    """
    varying = {_place(x.rstrip(MARKS)) for x in wrapper if "=" not in x}
    fixed = [(x.rstrip(MARKS), x[len(x.rstrip(MARKS)) :]) for x in wrapper if "=" in x]
    return [x for x, marks in fixed if "!" in marks and (_place(x.split("=")[0]) not in varying or "?" not in marks and "+" not in x)]


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            rows = batch.slice(first, 500)
            slots = [own_slots(text_slots(html or "")) for html in rows.column("html").to_pylist()]
            digest = lambda text: "=" + blake2b(text.encode(errors="replace"), digest_size=8).hexdigest()
            found = [[{"name": path if in_article(path) else path + digest(text), "text": text} for path, text in page] for page in slots]
            outlines = ["\n".join(fold([x["name"] for x in page])) for page in found]
            yield pa.record_batch([rows.column("page_id"), rows.column("url"), pa.array(outlines, pa.string()), pa.array(found, pa.list_(pa.struct([("name", pa.string()), ("text", pa.string())])))], ["page_id", "url", "outline", "slots"])


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    wrapper: list[str] | None = None
    for outline in sorted(rows.outline, key=lambda x: (len(x), x)):
        wrapper = outline.split("\n") if wrapper is None else align(wrapper, outline.split("\n"))
    return pd.DataFrame({"host": [rows.host.iloc[0]], "outline": ["\n".join(wrapper or [])]})


def _name_template(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [template_texts(wrapper.split("\n")) for wrapper in batch.column("outline").to_pylist()]
        yield pa.record_batch([*batch.columns, pa.array(texts, pa.list_(pa.string()))], ["host", "wrapper", "template"])


def extract_articles(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(page_id, url, text)`` of every row of ``pages(page_id, url, html)``, and ``(host, wrapper, template)``.

    ``text`` is the article's blocks in page order, joined by line breaks, with character references decoded and
    white space collapsed; it is empty where a page has no article or null html. ``wrapper`` is the expression of
    the host's pages, one item a line, and ``template`` lists its texts that are not read. Pages without a host are
    compared with no others. Text inside an ``article`` element is never template. A page whose ``main`` elements hold nothing
    but such texts keeps them.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    parsed = pages.mapInArrow(_parse, "page_id long, url string, outline string, slots array<struct<name:string,text:string>>")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    parsed = stored(parsed.withColumn("host", host), "page-slots")

    outlines = parsed.where("host <> '' and outline <> ''").select("host", "outline").distinct()
    shares = outlines.withColumn("share", F.pmod(F.xxhash64("outline"), F.lit(64))).groupBy("host", "share").applyInPandas(_merge, "host string, outline string")
    wrappers = shares.groupBy("host").applyInPandas(_merge, "host string, outline string")
    wrappers = stored(wrappers.mapInArrow(_name_template, "host string, wrapper string, template array<string>"), "wrappers")

    texts = parsed.select("page_id", "url", "host", "slots").join(wrappers.select("host", "template"), "host", "left")
    read = F.filter("slots", lambda slot: ~F.array_contains(F.coalesce("template", F.array().cast("array<string>")), slot["name"]))
    read = F.when((F.size(read) == 0) & F.exists("slots", lambda slot: slot["name"].contains("+")), F.col("slots")).otherwise(read)
    text = F.coalesce(F.array_join(F.transform(read, lambda slot: slot["text"]), "\n"), F.lit(""))
    return texts.select("page_id", "url", text.alias("text")), wrappers


def article_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page and its length."""
    texts, _ = extract_articles(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
