"""Byte and text helpers for topic records.

Topic records carry raw bytes. These expressions turn them into text without
ever raising: invalid UTF-8 becomes null instead of replacement characters or
an error, so one bad record never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(data: Column) -> Column:
    """UTF-8 text of a binary column.

    Null bytes give null, bytes that are not valid UTF-8 give null, and empty
    bytes give the empty string.
    """
    return F.try_validate_utf8(data.cast("string"))


# JSON as senders must write it: double quotes only, no bare NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# One pair of outer braces up to the text's end, with at most one level of objects inside and no escapes in strings.
PLAIN_OBJECT_PATTERN = r'\A\s*+\{(?:[^{}"]++|"[^"\\]*+"|\{(?:[^{}"]++|"[^"\\]*+")*+\})*+\}\s*+\z'


def is_whole_object(text: Column) -> Column:
    """True when ``text`` is one JSON object and nothing else, however deeply nested.

    The parser stops after the first value, so the text is read twice in
    places where a rest would break it: as the only element of an array and
    as a field of an object.
    """
    only = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<x:string>>", STRICT_JSON)
    field = F.from_json(F.concat(F.lit('{"r":'), text, F.lit("}")), "struct<r:struct<x:string>>", STRICT_JSON)["r"]
    return F.coalesce((F.size(only) == 1) & field.isNotNull(), F.lit(False))


def is_json_object(text: Column, parsed: Column | None = None, corrupt: Column | None = None) -> Column:
    """True when ``text`` is one complete JSON object, false otherwise (never null).

    Truncated text, arrays, scalars, plain text, blank input, single quotes
    and anything after the object make it false. When the caller already
    parsed the text with ``from_json`` under ``STRICT_JSON`` it may pass the
    parsed struct and its corrupt-record field: a parse without a corrupt
    record of text in the plain form is a complete object, so further parses
    are only paid for the few other records.
    """
    if parsed is None or corrupt is None:
        return is_whole_object(text)
    plain = parsed.isNotNull() & corrupt.isNull() & text.rlike(PLAIN_OBJECT_PATTERN)
    return F.when(plain, F.lit(True)).otherwise(is_whole_object(text))
