"""The hourly run and the maintenance cycle as jobs over a table store.

One run: plan every request from the catalogue, fetch them, land the
responses once in ``raw_payloads`` (nothing reads a response before it is
stored, so a retried task cannot change what was ingested), set aside bad
payloads, append observation, hourly and daily rows, then apply the
maintenance cycle: retention on all three tables and, in the 01 hour, the
rain back-fill.  Every step is replay-safe, so a failed run is simply run
again.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import ingest
from isobar.functions.literals import day, ntz
from isobar.operators import maintenance
from isobar.plans import requests
from isobar.schemas import RAW_PAYLOADS, STORED_DAILY, STORED_HOURLY, STORED_OBSERVATIONS
from isobar.sources.store import PART, TableStore

STORED_SCHEMAS = {"hourly_forecast": STORED_HOURLY, "daily_forecast": STORED_DAILY,
                  "observations": STORED_OBSERVATIONS}
# Partition date of a stored table.
PARTITION_OF = {"hourly_forecast": "ForecastTaken", "daily_forecast": "ForecastTaken",
                "observations": "Date"}


def request_plan(sites: DataFrame) -> DataFrame:
    """Every request of one run: forecasts, observations and gauges."""
    forecasts = requests.forecast_request_plan(sites).select(
        "city", "source", "kind", F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("station"), "path", "params", "auth")
    return forecasts.unionByName(requests.observation_request_plan(sites))


def conform(table: str, rows: DataFrame) -> DataFrame:
    """Rows of a stored table in the declared shape: columns matched by name,
    absent ones NULL, measures as doubles, plus the partition date."""
    schema = STORED_SCHEMAS[table]
    present = set(rows.columns)
    cols = [(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    part = F.col(PART) if PART in present else F.to_date(F.col(PARTITION_OF[table]))
    return rows.select(*cols, part.alias(PART))


def adopt_tables(store: TableStore, hourly: DataFrame, daily: DataFrame,
                 observations: DataFrame) -> None:
    """Start a store from existing stored tables (declared, then one version).

    Rows are dealt out by issue time before they are written.  A task that read a large file would
    otherwise sort all of its rows by date at once.
    """
    for name, rows in (("hourly_forecast", hourly), ("daily_forecast", daily),
                       ("observations", observations)):
        if not store.exists(name):
            store.rewrite(name, conform(name, rows).hint("rebalance", PARTITION_OF[name]))


def _changed_parts(store: TableStore, name: str, as_of: datetime) -> list[date | None]:
    """Partitions that a maintenance cycle changes.

    Retention changes those up to the cut-off's day.  The back-fill changes the daily
    partitions with a row dated yesterday, at most one for each day that is kept.
    """
    cutoff = (as_of - timedelta(days=maintenance.RETENTION_DAYS[name])).date()
    changed = {part for part in store.parts(name) if part and part <= cutoff}
    if name == "daily_forecast" and as_of.hour == maintenance.BACKFILL_HOUR:
        yesterday = day(as_of.date() - timedelta(days=1))
        rows = store.read(name).where(F.col("Date") == yesterday)
        changed.update(r[0] for r in rows.select(PART).distinct().collect())
    return list(changed)


def run_maintenance(store: TableStore, as_of: datetime, scope: str = "global") -> None:
    """Apply one maintenance cycle, writing only the partitions that it changes."""
    changed = {name: _changed_parts(store, name, as_of) for name in STORED_SCHEMAS}
    cycle = maintenance.maintenance_cycle(
        store.read("observations", changed["observations"]), store.read("hourly_forecast"),
        store.read("daily_forecast", changed["daily_forecast"]), as_of, scope)
    # The back-fill sums over all hourly rows; only those of changed partitions are written.
    cycle["hourly_forecast"] = maintenance.retain_hourly(
        store.read("hourly_forecast", changed["hourly_forecast"]), as_of)
    for name, rows in cycle.items():
        store.rewrite_parts(name, rows.hint("rebalance", PARTITION_OF[name]), changed[name])


def run_hourly_export(spark: SparkSession, sites: DataFrame, store_root: str, run_ts: datetime,
                      fetch, as_of: datetime | None = None, scope: str = "global") -> DataFrame:
    """One hourly run into ``store_root``; returns the rows it landed.

    ``fetch`` turns the request plan into landed payload rows (see
    :func:`isobar.sources.fetch.fetch_payloads`).
    """
    store = TableStore(spark, store_root)
    store.declare("raw_payloads", RAW_PAYLOADS)
    for name, schema in STORED_SCHEMAS.items():
        store.declare(name, schema)
    landed = fetch(request_plan(sites)).withColumn(PART, F.to_date("run_ts"))
    store.append_new("raw_payloads", landed, ["request_id"])
    # The partition predicate prunes the landing history to the run's day.
    raw = store.read("raw_payloads") \
        .where((F.col(PART) == day(run_ts.date())) & (F.col("run_ts") == ntz(run_ts))).drop(PART)
    ingest.ingest_observations(store, raw)
    ingest.ingest_forecasts(store, raw, "hourly")
    ingest.ingest_forecasts(store, raw, "daily")
    run_maintenance(store, as_of or run_ts, scope)
    return raw
