"""Cycles over a store against a run in plain Python, step by step."""

import os
from datetime import datetime, timedelta

import pandas as pd
import pytest

from isobar import jobs
from isobar.plans import cycles
from isobar.plans.hourly_run import adopt_tables
from isobar.sources.store import TableStore

KEEP = {"observations": ("Date", 21), "hourly_forecast": ("ForecastTaken", 7), "daily_forecast": ("ForecastTaken", 21)}


def _base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _tables(spark, base):
    return {t: spark.read.parquet(f"{base}/{t}.parquet").toPandas() for t in KEEP}


def _maintain(tables, as_of):
    """One cycle on pandas tables: rows that the back-fill set, and its total."""
    for name, (column, days) in KEEP.items():
        at = pd.to_datetime(tables[name][column])
        tables[name] = tables[name][~(at < as_of - timedelta(days=days))]
    if as_of.hour != 1:
        return 0, None
    yesterday = (as_of - timedelta(days=1)).date()
    hourly, daily = tables["hourly_forecast"], tables["daily_forecast"].copy()
    rain = hourly[(hourly.model == "MetOffice") & (hourly.Date == yesterday)].RainVolume.dropna().astype(float)
    total = rain.sum() if len(rain) else None
    hit = daily.Date == yesterday
    daily["RainVolume"] = daily.RainVolume.astype(float)
    daily.loc[hit, "RainVolume"] = total
    tables["daily_forecast"] = daily
    return int(hit.sum()), total


def _same(a, b):
    return (a is None or pd.isna(a)) and (b is None or pd.isna(b)) or a == pytest.approx(b, rel=1e-6)


def test_local_hours_repeat_at_the_clock_change():
    hours = cycles.local_hours(datetime(2025, 10, 21, 0, 1), datetime(2025, 10, 27, 1, 1))
    assert len(hours) == 147 and hours[121] == hours[122] == datetime(2025, 10, 26, 1, 1)
    assert cycles.local_hours(datetime(2025, 3, 30, 0, 1), datetime(2025, 3, 30, 3, 1)) == [
        datetime(2025, 3, 30, h, 1) for h in (0, 2, 3)]


def test_replay_equals_a_step_by_step_run_and_the_composed_one(spark, scratch, monkeypatch):
    monkeypatch.setattr(cycles, "COMPACT_EVERY", 7)
    base = _base("sf0.001")
    start, end = datetime(2025, 10, 25, 20, 1), datetime(2025, 10, 26, 4, 1)
    times = cycles.local_hours(start, end)
    store = TableStore(spark, scratch)
    adopt_tables(store, *(spark.read.parquet(f"{base}/{t}.parquet") for t in ("hourly_forecast", "daily_forecast", "observations")))
    report = cycles.replay_maintenance(store, times).orderBy("cycle").collect()
    tables = _tables(spark, base)
    assert len(report) == len(times) == 10
    for row, as_of in zip(report, times):
        hits, total = _maintain(tables, as_of)
        assert (row.as_of, row.observations_rows, row.hourly_rows, row.daily_rows, row.backfilled_rows) == (
            as_of, *(len(tables[t]) for t in KEEP), hits)
        assert _same(row.rain_total, total)
    stored = {r.id: r.RainVolume for r in store.read("daily_forecast").collect()}
    composed = jobs.maintenance.maintenance_replay(*(spark.read.parquet(f"{base}/{t}.parquet") for t in (
        "hourly_forecast", "daily_forecast")), start, end)
    assert {str(r.id) for r in composed.collect()} == set(stored)
    assert all(_same(stored[str(r.id)], r.RainVolume) for r in composed.collect())


def _forecasts(spark, hours):
    """Made-up daily forecasts, one for each issue hour of 1 June 2025, in a single task."""
    return spark.range(hours).coalesce(1).selectExpr(
        "id", "date'2025-06-01' as Date", "'a' as city", "'MetOffice' as model",
        "timestamp_ntz'2025-06-01 00:00:00' + make_dt_interval(0, cast(id as int)) as ForecastTaken")


def test_an_expiring_hour_leaves_the_rest_of_its_day_as_it_is(spark, scratch):
    store = TableStore(spark, scratch)
    rows = _forecasts(spark, 24)
    adopt_tables(store, rows, rows, spark.createDataFrame([], "id long, Date date, city string"))
    done = cycles.Cycles(store)
    done.maintain(datetime(2025, 6, 22, 4, 1))
    first = set(store._folders("daily_forecast"))
    done.maintain(datetime(2025, 6, 22, 5, 1))
    left = set(store._folders("daily_forecast"))
    assert len(first) == 19 and len(left) == 18 and left < first
    assert done.rows["daily_forecast"] == store.read("daily_forecast").count() == 18
    assert {str(r.part) for r in store.read("daily_forecast").collect()} == {"2025-06-01"}
    assert store.parts("daily_forecast") == [datetime(2025, 6, 1).date()]


def test_a_large_day_is_stored_by_more_than_one_task(spark, scratch):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        store = TableStore(spark, scratch)
        rows = _forecasts(spark, 24)
        adopt_tables(store, rows, rows, spark.createDataFrame([], "id long, Date date, city string"))
    finally:
        spark.conf.set(setting, "true")
    assert all(len(store.read(t).inputFiles()) > 1 for t in ("hourly_forecast", "daily_forecast"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catching_up_stores_what_every_run_would_have(spark, scratch, folder):
    base = _base(folder)
    raw = spark.read.parquet(f"{base}/raw_payloads.parquet").where("run_ts < '2025-10-25 06:00' or run_ts >= '2025-10-26 22:00'")
    store = TableStore(spark, scratch)
    adopt_tables(store, *(spark.read.parquet(f"{base}/{t}.parquet") for t in ("hourly_forecast", "daily_forecast", "observations")))
    report = cycles.catch_up(store, raw).orderBy("run_hour").collect()
    new = {"hourly_forecast": jobs.forecasts.hourly_rows(raw).toPandas(), "daily_forecast": jobs.forecasts.daily_rows(raw).toPandas(),
           "observations": jobs.observations.city_observations(raw).toPandas()}
    rejects = jobs.payloads.quarantine_payloads(raw).toPandas()
    tables = _tables(spark, base)
    hours = sorted({t.floor("h") for t in raw.select("run_ts").toPandas().run_ts})
    assert [r.run_hour for r in report] == hours
    for row, hour in zip(report, hours):
        added = {}
        for name, rows in new.items():
            run = rows[rows["run_ts" if name == "observations" else "ForecastTaken"].dt.floor("h") == hour]
            added[name] = len(run)
            tables[name] = pd.concat([tables[name], run])
        _, total = _maintain(tables, hour + timedelta(minutes=1))
        assert (row.hourly_added, row.daily_added, row.observations_added) == tuple(added[t] for t in new)
        assert row.rejected == (rejects.run_ts.dt.floor("h") == hour).sum()
        assert (row.hourly_total, row.daily_total, row.observations_total) == tuple(len(tables[t]) for t in new)
        assert _same(row.rain_total, total)
    again = cycles.catch_up(store, raw).collect()
    assert all(r.hourly_added == r.daily_added == r.observations_added == 0 for r in again)
