"""Ingest jobs: landed payloads into the stored tables, exactly once.

Each job declares its tables if absent, writes the rejected payloads to the
``rejects`` table with their reason and appends the typed rows.  A row's id
is a 256-bit hash of (request_id, pos); replays are recognised by the lineage
columns themselves, so a request id landing twice, or a re-run job, adds
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.operators import forecasts, gauges, observations, payloads
from isobar.schemas import GAUGE_HISTORY, RAINFALL, REJECTS, STORED_DAILY, STORED_HOURLY, STORED_OBSERVATIONS
from isobar.sources.store import PART, TableStore

TABLES = {"hourly": "hourly_forecast", "daily": "daily_forecast"}
SCHEMAS = {"hourly": STORED_HOURLY, "daily": STORED_DAILY}


def row_id(*cols) -> F.Column:
    """Stable 256-bit id of a source record as text, equal on every replay."""
    return F.sha2(F.concat_ws(":", *cols), 256)


def write_rejects(store: TableStore, raw: DataFrame) -> None:
    store.declare("rejects", REJECTS)
    rejects = payloads.quarantine_payloads(raw).withColumn(PART, F.to_date("run_ts"))
    store.append_new("rejects", rejects, ["request_id"])


def forecast_store_rows(rows: DataFrame, kind: str) -> DataFrame:
    """Typed forecast rows in the stored-table shape, partitioned by issue date."""
    schema = SCHEMAS[kind]
    with_id = rows.withColumn("id", row_id("request_id", "pos")) \
        .withColumn(PART, F.to_date("ForecastTaken"))
    return with_id.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], PART)


def ingest_forecasts(store: TableStore, raw: DataFrame, kind: str) -> None:
    """Append every accepted forecast record of one timestep; rejects aside."""
    table = TABLES[kind]
    store.declare(table, SCHEMAS[kind])
    landed = raw.where(F.col("kind") == kind)
    write_rejects(store, landed)
    rows = (forecasts.hourly_rows(landed) if kind == "hourly" else forecasts.daily_rows(landed))
    store.append_new(table, forecast_store_rows(rows, kind), ["request_id", "pos"])


def observation_store_rows(rows: DataFrame) -> DataFrame:
    return observation_columns(rows.withColumn("id", row_id("request_id")))


def observation_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in STORED_OBSERVATIONS.fields],
                       F.col("Date").alias(PART))


def ingest_observations(store: TableStore, raw: DataFrame) -> None:
    """Append one row per accepted observation with its run's gauge rainfall."""
    store.declare("observations", STORED_OBSERVATIONS)
    landed = raw.where(F.col("kind").isin("observation", "gauge"))
    write_rejects(store, landed)
    rows = observations.city_observations_with_ids(landed)
    store.append_new("observations", observation_store_rows(rows), ["request_id"])


def ingest_gauge_history(store: TableStore, raw: DataFrame) -> None:
    """Merge the readings of landed gauge responses into the stored history; unreadable ones aside.

    Only days with a new or corrected reading are written.
    """
    store.declare("gauge_history", GAUGE_HISTORY)
    store.declare("rejects", REJECTS)
    store.append_new("rejects", gauges.unreadable_responses(raw).withColumn(PART, F.to_date("run_ts")), ["request_id"])
    landed = gauges.gauge_history(raw).withColumn(PART, F.to_date("read_at")).persist()
    try:
        # Dates, as many as the days that the responses span.
        stored = store.read("gauge_history", [r[0] for r in landed.select(PART).distinct().collect()])
        same = [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in gauges.HISTORY_KEY]
        newer = F.struct("n.run_ts", "n.rain") > F.struct("s.run_ts", "s.rain")
        fresh = landed.alias("n").join(stored.alias("s"), same, "left").where(F.col("s.read_at").isNull() | newer)
        days = [r[0] for r in fresh.select(f"n.{PART}").distinct().collect()]
        new = landed.where(F.col(PART).isin(*days)) if days else landed.limit(0)
        merged = gauges.newest_readings(store.read("gauge_history", days).unionByName(new))
        store.rewrite_parts("gauge_history", merged.withColumn(PART, F.to_date("read_at")).hint("rebalance", PART), days)
    finally:
        landed.unpersist()


def ingest_observation_history(store: TableStore, raw: DataFrame) -> None:
    """Append the hours that observation payloads carry and the store lacks.

    Their rainfall is NULL, since gauges are read for a run's own hour only.
    """
    new = observations.missing_hours(raw, store.read("observations"))
    rows = new.withColumns({"id": row_id("request_id", "pos"), **{c: F.lit(None) for c in RAINFALL}})
    store.append_new("observations", observation_columns(rows), observations.HOUR)


HOURLY_OUTPUT = forecasts.HOURLY_COLUMNS
DAILY_OUTPUT = forecasts.DAILY_COLUMNS


def stored_forecasts(store: TableStore, kind: str) -> DataFrame:
    """The stored forecast rows with their lineage, in the ingest output shape."""
    columns = HOURLY_OUTPUT if kind == "hourly" else DAILY_OUTPUT
    return store.read(TABLES[kind]).select(*columns)
