"""Retention boundaries, back-fill scopes, the cycle gate and the replay."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from isobar.operators import maintenance
from isobar.schemas import DAILY_FORECAST, HOURLY_FORECAST, OBSERVATIONS


def _obs(spark, dates):
    rows = [(i, d, "12:00:00", "Alpha", 1.0, 1.0, "W", 0.0, 0.0, 0.0) for i, d in enumerate(dates)]
    return spark.createDataFrame(rows, OBSERVATIONS)


def _hourly(spark, rows):
    # rows: (id, Date, city, model, ForecastTaken, RainVolume)
    full = [(i, d, "00:00:00", c, m, ft, 1.0, 1.0, 1.0, 1.0, rv) for i, d, c, m, ft, rv in rows]
    return spark.createDataFrame(full, HOURLY_FORECAST)


def _daily(spark, rows):
    # rows: (id, Date, city, model, ForecastTaken, RainVolume)
    full = [(i, d, c, m, ft, 1.0, 2.0, 1.0, 1.0, 1.0, rv) for i, d, c, m, ft, rv in rows]
    return spark.createDataFrame(full, DAILY_FORECAST)


def test_observation_retention_keeps_nulls_and_boundary(spark):
    obs = _obs(spark, [date(2025, 6, 1), date(2025, 6, 2), None])
    kept = maintenance.retain_observations(obs, datetime(2025, 6, 22, 0, 1))
    assert sorted(str(r["Date"]) for r in kept.collect()) == ["2025-06-02", "None"]


def test_hourly_retention_strict(spark):
    h = _hourly(spark, [(1, date(2025, 6, 15), "A", "MetOffice", datetime(2025, 6, 15, 12), 1.0),
                        (2, date(2025, 6, 15), "A", "MetOffice", datetime(2025, 6, 15, 13), 1.0)])
    kept = maintenance.retain_hourly(h, datetime(2025, 6, 22, 13, 0))
    assert [r["id"] for r in kept.collect()] == [2]


def test_daily_retention(spark):
    d = _daily(spark, [(1, date(2025, 6, 1), "A", "AccuWeather", datetime(2025, 6, 1, 13), 1.0),
                       (2, date(2025, 6, 1), "A", "AccuWeather", datetime(2025, 6, 1, 14), 1.0)])
    kept = maintenance.retain_daily(d, datetime(2025, 6, 22, 13, 1))
    assert [r["id"] for r in kept.collect()] == [2]


YESTERDAY = date(2025, 6, 21)
AS_OF = datetime(2025, 6, 22, 1, 1)


def _backfill_inputs(spark):
    hourly = _hourly(spark, [
        (1, YESTERDAY, "Alpha", "MetOffice", datetime(2025, 6, 21, 10), 1.0),
        (2, YESTERDAY, "Alpha", "MetOffice", datetime(2025, 6, 21, 11), 2.0),
        (3, YESTERDAY, "Beta", "MetOffice", datetime(2025, 6, 21, 10), 4.0),
        (4, YESTERDAY, "Beta", "AccuWeather", datetime(2025, 6, 21, 10), 50.0),
    ])
    daily = _daily(spark, [
        (10, YESTERDAY, "Alpha", "MetOffice", datetime(2025, 6, 21, 10), None),
        (11, YESTERDAY, "Beta", "MetOffice", datetime(2025, 6, 21, 10), None),
        (12, YESTERDAY, "Beta", "AccuWeather", datetime(2025, 6, 21, 10), 3.0),
        (13, date(2025, 6, 22), "Beta", "AccuWeather", datetime(2025, 6, 21, 10), 5.0),
    ])
    return hourly, daily


def test_global_backfill_sets_every_row_of_yesterday(spark):
    hourly, daily = _backfill_inputs(spark)
    out = {r["id"]: r["RainVolume"] for r in maintenance.rain_backfill(daily, hourly, AS_OF).collect()}
    assert out == {10: 7.0, 11: 7.0, 12: 7.0, 13: 5.0}


def test_backfill_only_in_the_01_hour(spark):
    hourly, daily = _backfill_inputs(spark)
    out = {r["id"]: r["RainVolume"]
           for r in maintenance.rain_backfill(daily, hourly, AS_OF + timedelta(hours=1)).collect()}
    assert out == {10: None, 11: None, 12: 3.0, 13: 5.0}


def test_backfill_without_hourly_rows_sets_null(spark):
    hourly, daily = _backfill_inputs(spark)
    out = {r["id"]: r["RainVolume"]
           for r in maintenance.rain_backfill(daily, hourly.limit(0), AS_OF).collect()}
    assert out[12] is None and out[13] == 5.0


def test_city_backfill_uses_latest_issue_of_met_office_rows(spark):
    hourly, daily = _backfill_inputs(spark)
    out = {r["id"]: r["RainVolume"]
           for r in maintenance.rain_backfill_by_city(daily, hourly, AS_OF).collect()}
    assert out == {10: 2.0, 11: 4.0, 12: 3.0, 13: 5.0}


def test_backfill_is_idempotent(spark):
    hourly, daily = _backfill_inputs(spark)
    once = maintenance.rain_backfill(daily, hourly, AS_OF)
    twice = maintenance.rain_backfill(once, hourly, AS_OF)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_replay_equals_cycle_by_cycle(spark):
    start, end = datetime(2025, 6, 20, 22, 1), datetime(2025, 6, 22, 2, 1)
    hourly = _hourly(spark, [
        (1, date(2025, 6, 20), "A", "MetOffice", datetime(2025, 6, 13, 2), 1.0),
        (2, date(2025, 6, 20), "A", "MetOffice", datetime(2025, 6, 14, 5), 2.0),
        (3, date(2025, 6, 21), "A", "MetOffice", datetime(2025, 6, 14, 23), 4.0),
        (4, date(2025, 6, 21), "B", "MetOffice", datetime(2025, 6, 21, 3), 8.0),
        (5, date(2025, 6, 21), "B", "AccuWeather", datetime(2025, 6, 21, 3), 16.0),
    ])
    daily = _daily(spark, [
        (10, date(2025, 6, 20), "A", "MetOffice", datetime(2025, 6, 19, 1), None),
        (11, date(2025, 6, 21), "B", "AccuWeather", datetime(2025, 6, 20, 1), 9.0),
        (12, date(2025, 6, 22), "B", "AccuWeather", datetime(2025, 5, 31, 1), 9.0),
        (13, date(2025, 6, 19), "B", "AccuWeather", datetime(2025, 6, 18, 1), 9.0),
    ])
    obs = _obs(spark, [date(2025, 6, 1)])
    tables = {"observations": obs, "hourly_forecast": hourly, "daily_forecast": daily}
    for t in maintenance.cycle_times(start, end):
        tables = maintenance.maintenance_cycle(tables["observations"], tables["hourly_forecast"],
                                               tables["daily_forecast"], t)
        tables = {k: spark.createDataFrame(v.collect(), v.schema) for k, v in tables.items()}
    stepwise = sorted(tuple(r) for r in tables["daily_forecast"].collect())
    composed = maintenance.maintenance_replay(hourly, daily, start, end)
    assert sorted(tuple(r) for r in composed.collect()) == stepwise
    assert {r["id"]: r["RainVolume"] for r in composed.collect()}[10] == 2.0


def test_store_cycle_writes_only_changed_partitions_and_matches_the_operators(spark, scratch):
    from isobar.plans.hourly_run import adopt_tables, run_maintenance
    from isobar.sources.store import TableStore
    as_of = datetime(2025, 6, 22, 1, 30)
    hourly = _hourly(spark, [
        (1, date(2025, 6, 10), "Alpha", "MetOffice", datetime(2025, 6, 10, 5), 1.0),   # expired day
        (2, date(2025, 6, 15), "Alpha", "MetOffice", datetime(2025, 6, 15, 1), 2.0),   # boundary day, expired
        (3, date(2025, 6, 15), "Alpha", "MetOffice", datetime(2025, 6, 15, 2), 3.0),   # boundary day, kept
        (4, date(2025, 6, 21), "Alpha", "MetOffice", None, 4.0),                       # NULL issue time
        (5, date(2025, 6, 21), "Alpha", "MetOffice", datetime(2025, 6, 21, 3), 5.0),
    ])
    daily = _daily(spark, [
        (1, date(2025, 6, 21), "Alpha", "MetOffice", datetime(2025, 5, 30, 9), 0.0),   # expired
        (2, date(2025, 6, 21), "Alpha", "MetOffice", datetime(2025, 6, 20, 9), None),
        (3, date(2025, 6, 21), "Alpha", "MetOffice", None, None),
    ])
    obs = _obs(spark, [date(2025, 6, 20)])
    store = TableStore(spark, scratch)
    adopt_tables(store, hourly, daily, obs)
    before = {name: set(store.read(name).inputFiles()) for name in ("hourly_forecast", "observations")}
    run_maintenance(store, as_of)
    # Rows of the boundary day are written anew; other days keep their files.
    new = set(store.read("hourly_forecast").inputFiles()) - before["hourly_forecast"]
    assert new and all("part=2025-06-15" in file for file in new)
    assert set(store.read("observations").inputFiles()) == before["observations"]
    assert date(2025, 6, 10) not in store.parts("hourly_forecast")
    expected = maintenance.maintenance_cycle(obs, hourly, daily, as_of)
    for name in ("hourly_forecast", "daily_forecast", "observations"):
        got = {(r["id"], r.asDict().get("RainVolume")) for r in store.read(name).collect()}
        want = {(str(r["id"]), r.asDict().get("RainVolume")) for r in expected[name].collect()}
        assert got == want, name
    assert {r["id"] for r in store.read("hourly_forecast").collect()} == {"3", "4", "5"}
    # The 01-hour back-fill: yesterday's Met Office hourly rain still present (4 + 5).
    assert {(r["id"], r["RainVolume"]) for r in store.read("daily_forecast").collect()} \
        == {("2", 9.0), ("3", 9.0)}
    run_maintenance(store, as_of)
    assert {(r["id"], r["RainVolume"]) for r in store.read("daily_forecast").collect()} \
        == {("2", 9.0), ("3", 9.0)}
