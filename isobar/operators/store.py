"""Upkeep of the stored tables: collapsing repeats and merging new landings.

Both are aggregations with map-side combining; a hot key (one busy place
polled many times an hour) is combined partially before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURLY_KEY = ["city", "model", "ForecastTaken", "Date", "Time"]
DAILY_KEY = ["city", "model", "ForecastTaken", "Date"]
OBSERVATION_KEY = ["city", "Date", "Time"]
#: Of landed forecast rows with one key, the largest in these columns is the newest.
NEWEST_RECORD = ["run_ts", "request_id", "pos"]
#: Columns of a stored row that say where it came from.
LINEAGE = ["id", "request_id", "pos", "run_ts", "part"]


def dedupe_store(stored: DataFrame, id_col: str = "id") -> DataFrame:
    """Keep the smallest id of every group of rows equal apart from the id.

    GROUP BY matches NULL with NULL, which is what "equal" means here.
    """
    rest = [c for c in stored.columns if c != id_col]
    return stored.groupBy(*rest).agg(F.min(id_col).alias(id_col)).select(*stored.columns)


def newest_landed(landed: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One landed row for each natural key: that of the latest run, or the largest in ``order``."""
    rest = [c for c in landed.columns if c not in (*key, *order)]
    return landed.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("w")).select(*key, "w.*")


def replace_by_key(stored: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """``stored`` with ``new`` in place of all rows that share a key with it; both have the same columns.

    A NULL in the key matches nothing, so such stored rows stay.  Replacing again by the same rows
    changes nothing.
    """
    return stored.join(new.select(*key), key, "left_anti").select(*new.columns).unionByName(new)


def merge_report(merged: DataFrame, landed_ref: Column) -> DataFrame:
    """Every merged row with where it came from: ``landed_ref`` names a landed row, its id a stored one."""
    landed = F.col("request_id").isNotNull()
    return merged.select(F.when(landed, landed_ref).otherwise(F.col("id")).alias("row_ref"),
                         F.when(landed, "landed").otherwise("store").alias("origin"),
                         *[c for c in merged.columns if c not in LINEAGE])
