"""Column expressions shared by the operators (all JVM-side built-ins)."""

from isobar.functions.timeparse import (
    date_of,
    date_time,
    hour_floor,
    hours_between,
    is_iso_datetime,
    micros_between,
    minutes_between,
    offset_text,
    time_of,
    utc_clock_time,
    wall_clock,
)
from isobar.functions.values import decimal_text, jnum, jstr, nan_to_null

__all__ = [
    "date_of", "date_time", "hour_floor", "hours_between", "is_iso_datetime",
    "micros_between", "minutes_between", "offset_text", "time_of", "utc_clock_time", "wall_clock",
    "decimal_text", "jnum", "jstr", "nan_to_null",
]
