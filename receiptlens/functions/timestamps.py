"""Feed timestamps: ISO and ctime-style renderings to UTC instants.

Feeds render the same instant in several ways.  Two families are accepted,
after surrounding spaces are removed:

* ISO: ``yyyy-MM-dd``, optionally followed by a space or ``T`` and
  ``HH:mm``, ``HH:mm:ss`` or ``HH:mm:ss.f`` (1 to 6 fraction digits), then
  optionally ``Z`` or an offset ``+HH:mm`` / ``-HH:mm``.  No zone means UTC and
  a missing time means midnight.
* ctime: ``weekday month day HH:mm:ss yyyy`` with one or more spaces between
  fields.  Weekday and month are English names, full or three letters; the
  weekday is not checked against the date.  The day has one or two digits.

Anything else, including impossible calendar dates such as February 30, is
NULL.  One regular expression validates each family; the fields are then cut
out by position (ISO) or by splitting on spaces (ctime) and assembled with
``try_make_timestamp``, so the parse stays in generated code and never raises
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
    r"(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d|[+-]18:00)?)?\z"
)

# English day and month names, full and abbreviated to three letters.
_WEEKDAYS = (
    "mon|tue|wed|thu|fri|sat|sun|"
    "monday|tuesday|wednesday|thursday|friday|saturday|sunday"
)
_MONTHS = (
    "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec|"
    "january|february|march|april|june|july|august|september|october|november|december"
)
# Three-letter month prefixes in calendar order; (position + 2) / 3 is the month.
_MONTH_ORDER = "janfebmaraprmayjunjulaugsepoctnovdec"

_CTIME = (
    rf"(?i)^(?:{_WEEKDAYS}) +(?:{_MONTHS}) +\d{{1,2}} +"
    r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d +\d{4}\z"
)


def _int(text: Column) -> Column:
    return text.try_cast("int")


def _iso_instant(s: Column) -> Column:
    has_seconds = F.substring(s, 17, 1) == ":"
    fraction = F.regexp_extract(s, r"^.{19}\.(\d+)", 1)
    seconds = F.concat(
        F.when(has_seconds, F.substring(s, 18, 2)).otherwise(F.lit("00")),
        F.lit("."),
        F.when(fraction == "", F.lit("0")).otherwise(fraction),
    ).try_cast("decimal(8,6)")
    offset = F.regexp_extract(s, r"[+-]\d{2}:\d{2}\z", 0)
    zone = F.when(offset == "", F.lit("UTC")).otherwise(offset)
    has_time = F.length(s) > 10
    return F.try_make_timestamp(
        _int(F.substring(s, 1, 4)),
        _int(F.substring(s, 6, 2)),
        _int(F.substring(s, 9, 2)),
        F.when(has_time, _int(F.substring(s, 12, 2))).otherwise(F.lit(0)),
        F.when(has_time, _int(F.substring(s, 15, 2))).otherwise(F.lit(0)),
        F.when(has_time, seconds).otherwise(F.lit(0).cast("decimal(8,6)")),
        zone,
    )


def _ctime_instant(s: Column) -> Column:
    parts = F.split(s, " +")
    clock = F.split(F.get(parts, 3), ":")
    month = (F.instr(F.lit(_MONTH_ORDER), F.lower(F.substring(F.get(parts, 1), 1, 3))) + 2) / 3
    return F.try_make_timestamp(
        _int(F.get(parts, 4)),
        month.cast("int"),
        _int(F.get(parts, 2)),
        _int(F.get(clock, 0)),
        _int(F.get(clock, 1)),
        F.get(clock, 2).try_cast("decimal(8,6)"),
        F.lit("UTC"),
    )


def normalize_timestamp(raw: Column | str) -> Column:
    """Parse a raw feed date string into a UTC ``timestamp``; NULL when invalid."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    s = F.trim(raw)
    return (
        F.when(s.rlike(_ISO), _iso_instant(s))
        .when(s.rlike(_CTIME), _ctime_instant(s))
        .otherwise(F.lit(None).cast("timestamp"))
    )
