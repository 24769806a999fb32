"""Event-time parsing and formatting, independent of the session time zone.

Readings carry their event time as text. Two readers exist:

* lenient: a calendar date ``yyyy-MM-dd``, optionally followed by a space or
  ``T`` and ``HH:mm:ss`` with an optional fraction of up to six digits and an
  optional zone (``Z`` or ``+hh:mm``). No zone means UTC; a bare date means
  midnight UTC.
* strict: exactly ``yyyy-MM-dd HH:mm:ss``, read as UTC.

Everything else, including out-of-range fields such as month 13, gives null
and never an error. The text is first checked against a pattern, then given an
explicit zone and cast with ``try_cast``, and output text and dates are built
from epoch arithmetic, so results are the same whatever
``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, optional time with fraction, optional zone.
LENIENT_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$"
# The only form the strict reader accepts.
STRICT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# ISO instants written into alert JSON, always in UTC.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

SECONDS_PER_DAY = 86400


def _with_zone(text: Column) -> Column:
    """Append ``Z`` (or a midnight time and ``Z``) where the text has no zone."""
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    return (
        F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00Z")))
        .when(has_zone, text)
        .otherwise(F.concat(text, F.lit("Z")))
    )


def event_time_lenient(text: Column) -> Column:
    """Timestamp of a lenient event-time text, else null."""
    return F.when(text.rlike(LENIENT_PATTERN), _with_zone(text).try_cast("timestamp"))


def event_time_strict(text: Column) -> Column:
    """Timestamp of an exact ``yyyy-MM-dd HH:mm:ss`` text read as UTC, else null."""
    return F.when(text.rlike(STRICT_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def event_time(text: Column, strict: bool = False) -> Column:
    return event_time_strict(text) if strict else event_time_lenient(text)


def _whole(value: Column, unit: int) -> Column:
    """How many whole units lie below ``value``; exact where a plain division of large numbers would round up."""
    return ((value - F.pmod(value, F.lit(unit))) / unit).cast("long")


def wire_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC; fractions are truncated, never rounded.

    Built from whole days and seconds since the epoch, so no time zone is
    involved: rendering through the session zone would shift instants that
    fall in that zone's daylight-saving gaps or overlaps.
    """
    micros = F.unix_micros(ts)
    days = _whole(micros, SECONDS_PER_DAY * 1_000_000)
    seconds = _whole(F.pmod(micros, F.lit(SECONDS_PER_DAY * 1_000_000)), 1_000_000)
    clock = F.format_string(
        "%02d:%02d:%02d",
        F.floor(seconds / 3600).cast("int"),
        F.floor((seconds % 3600) / 60).cast("int"),
        (seconds % 60).cast("int"),
    )
    date = F.date_from_unix_date(days.cast("int")).cast("string")
    return F.when(ts.isNotNull(), F.concat(date, F.lit(" "), clock))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(_whole(F.unix_micros(ts), SECONDS_PER_DAY * 1_000_000).cast("int"))


def json_time_options(pattern: str = ISO_INSTANT_FORMAT) -> dict[str, str]:
    """Options for ``to_json``/``from_json`` that write instants in UTC."""
    return {"timestampFormat": pattern, "timeZone": "UTC"}
