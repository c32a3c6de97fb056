"""Wall-clock parsing of provider timestamps.

Providers write ISO-8601 text with an optional ``Z`` or ``+hh:mm`` offset.
The stored tables keep the wall clock as written: the offset is dropped, not
applied, and every value is read on its own, so one payload may mix offsets
(as AccuWeather does across the autumn clock change).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, then optional T hh:mm with optional seconds and fraction, then an
# optional Z or +hh:mm / -hh:mm offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
OFFSET_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wall_clock(text) -> Column:
    """Parse ISO text to a zone-less timestamp, keeping the written wall clock."""
    return F.regexp_replace(_c(text), OFFSET_SUFFIX, "").try_cast("timestamp_ntz")


def is_iso_datetime(text, allow_date: bool = False) -> Column:
    """True when ``text`` is a real date-time (or, if allowed, a date alone)."""
    text = _c(text)
    shape = text.rlike(ISO_DATETIME)
    if allow_date:
        shape = shape | text.rlike(ISO_DATE)
    return F.coalesce(shape & wall_clock(text).isNotNull(), F.lit(False))


def offset_text(text) -> Column:
    """The offset suffix as written (``Z``, ``+01:00``), NULL when absent."""
    return F.nullif(F.regexp_extract(_c(text), OFFSET_SUFFIX, 1), F.lit(""))


def utc_clock_time(text) -> Column:
    """The UTC time of ISO text: its offset is applied, text without one is UTC already."""
    offset = F.coalesce(F.nullif(offset_text(text), F.lit("Z")), F.lit("+00:00"))
    minutes = F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 5, 2).try_cast("int")
    east = F.when(offset.startswith("-"), -minutes).otherwise(minutes)
    return wall_clock(text) - F.make_dt_interval(mins=east)


def date_of(ts) -> Column:
    return F.to_date(_c(ts))


def time_of(ts) -> Column:
    """Time of day as ``HH:mm:ss`` text, the stored representation."""
    return F.date_format(_c(ts), "HH:mm:ss")


def hour_floor(ts) -> Column:
    """The run's hour: a timestamp cut down to the hour, still zone-less."""
    return F.date_trunc("HOUR", _c(ts)).cast("timestamp_ntz")


def date_time(date, time) -> Column:
    """Combine a stored ``Date`` and ``Time`` text into a zone-less timestamp."""
    return F.concat_ws(" ", _c(date).cast("string"), _c(time)).try_cast("timestamp_ntz")


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end``, both read as wall clocks."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def hours_between(start, end) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(3_600_000_000)).cast("long")


def minutes_between(start, end) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(60_000_000)).cast("long")
