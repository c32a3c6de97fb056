"""Parquet tables by name below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(base, name))


def read_payloads(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """The landed payloads.

    A landing file written as one row group is read by one task.  ``partitions`` deals such
    rows evenly over that many tasks before their bodies are parsed, at the cost of moving
    the bodies; leave it out for landings of many files or row groups.
    """
    raw = read_table(spark, base, "raw_payloads")
    return raw.repartition(partitions) if partitions else raw
