"""Literals for zone-less wall-clock parameters."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal; no session or driver time zone is applied."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def day(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")
