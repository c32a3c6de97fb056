"""Typed reads from parsed JSON documents (Spark VARIANT values)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction; surrounding white space allowed.
DECIMAL_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"


def nan_to_null(c: Column) -> Column:
    """NaN is not a measurement: read it as NULL."""
    return F.when(~F.isnan(c), c)


def jnum(doc: Column, path: str) -> Column:
    """A number at ``path``; NULL when missing, null, NaN or not numeric."""
    return nan_to_null(F.try_variant_get(doc, path, "double"))


def jstr(doc: Column, path: str) -> Column:
    """Text at ``path``; numbers are rendered as text, missing gives NULL."""
    return F.try_variant_get(doc, path, "string")


def decimal_text(text: Column) -> Column:
    """Decimal text read as a number; anything else (``n/a``, ``---``) is NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
