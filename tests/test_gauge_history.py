"""The gauges' history against a plain merge of the archived responses, and what is scored against it."""

import json
import os
from datetime import datetime, timedelta

import pytest

from isobar import ingest, jobs
from isobar.operators.gauges import measured_days
from isobar.operators.verification import daily_rain_volume_verification
from isobar.sources.store import TableStore
from tests.fixtures import frame, row

BOXES = {"DEFRA": ("items", "dateTime", "value"), "NRW": ("parameterReadings", "time", "value"), "SEPA": (None, "Timestamp", "Value")}


def _number(value):
    try:
        return None if value is None or isinstance(value, bool) else float(value)
    except ValueError:
        return None


def _merged(rows):
    """Reading by reading, in any order: the latest run's value, the largest if several tie."""
    history = {}
    for r in rows:
        if r.status != 200 or r.kind != "gauge" or r.source not in BOXES:
            continue
        box, at, value = BOXES[r.source]
        try:
            body = json.loads(r.body)
            records = body.get(box) if box else body
        except (TypeError, ValueError, AttributeError):
            continue
        for reading in records if isinstance(records, list) else []:
            rain = _number(reading.get(value))
            try:
                when = (datetime.strptime(reading[at], "%d/%m/%Y %H:%M:%S") if r.source == "SEPA"
                        else datetime.fromisoformat(reading[at].rstrip("Z")))
            except (KeyError, TypeError, ValueError):
                continue
            if rain is not None:
                key = (r.city, r.station, r.source, when)
                history[key] = max(history.get(key, (datetime.min, 0.0)), (r.run_ts, rain))
    return history


def _rows(history):
    return {(r.city, r.station, r.network, r.read_at): (r.run_ts, r.rain) for r in history.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_a_plain_merge_and_loading_again_changes_nothing(spark, scratch, folder):
    archive = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "gauge_archive.parquet"))
    want = _merged(archive.collect())
    assert {k[2] for k in want} >= {"SEPA"} and len(want) > 1000
    store = TableStore(spark, scratch)
    half = archive.where("hash(request_id) % 2 = 0")
    ingest.ingest_gauge_history(store, half)
    ingest.ingest_gauge_history(store, archive)
    assert _rows(store.read("gauge_history")) == want
    assert store.read("gauge_history").count() == len(want)
    rejects, versions = store.read("rejects").count(), store.versions("gauge_history")
    ingest.ingest_gauge_history(store, archive)
    assert store.versions("gauge_history") == versions and store.read("rejects").count() == rejects > 0


def test_corrections_replace_and_gaps_do_not_erase(spark, scratch):
    run = datetime(2025, 6, 2, 0, 1)
    body = lambda *values: {"items": [{"dateTime": f"2025-06-01T0{i}:00:00Z", "value": v} for i, v in enumerate(values)]}
    sent = [row("a", "DEFRA", "gauge", body(0, 1, 2, 3), station="7", run_ts=run),
            row("b", "DEFRA", "gauge", body(5, None), station="7", run_ts=run + timedelta(days=1)),
            row("c", "DEFRA", "gauge", {"items": []}, station="7", run_ts=run + timedelta(days=2)),
            row("d", "DEFRA", "gauge", "<html>", station="7", run_ts=run + timedelta(days=2))]
    store = TableStore(spark, scratch)
    for landing in (sent[1:], sent[:1]):  # the older response lands last
        ingest.ingest_gauge_history(store, frame(spark, landing))
    assert sorted(r.rain for r in store.read("gauge_history").collect()) == [1, 2, 3, 5]
    assert [r.request_id for r in store.read("rejects").collect()] == ["d"]


def test_daily_volumes_are_scored_against_whole_measured_days(spark):
    day = datetime(2025, 6, 1)
    history = [("A", station, "NRW", day + timedelta(hours=h), total / 24, day)
               for station, total, hours in (("1", 4.0, 24), ("2", 6.0, 24), ("3", 90.0, 23)) for h in range(hours)]
    history = spark.createDataFrame(history, "city string, station string, network string, read_at timestamp_ntz, "
                                             "rain double, run_ts timestamp_ntz")
    assert [(r.city, r.Date, round(r.observed, 9)) for r in measured_days(history).collect()] == [("A", day.date(), 5.0)]
    daily = spark.createDataFrame(
        [("A", day.date(), "m", day - timedelta(days=2), 7.0), ("A", day.date(), "m", day - timedelta(days=2), 4.0),
         ("A", day.date(), "m", day, None), ("B", day.date(), "m", day, 1.0)],
        "city string, Date date, model string, ForecastTaken timestamp_ntz, RainVolume float")
    (score,) = daily_rain_volume_verification(daily, history).collect()
    assert (score.model, score.lead_days, score.n) == ("m", 2, 2)
    assert [round(v, 6) for v in (score.mean_observed, score.bias, score.mae, score.rmse)] == [5, 0.5, 1.5, round(2.5 ** 0.5, 6)]


def test_missing_hours_are_filled_once(spark, scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw, stored = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("raw_payloads", "observations"))
    refused = {r.request_id for r in jobs.quarantine_payloads(spark, base).collect()}
    known = {(r.city, r.Date, r.Time) for r in stored.collect()}
    want = {}
    for r in {r.request_id: r for r in raw.where("kind = 'observation'").collect()}.values():
        for pos, record in enumerate(json.loads(r.body) if r.request_id not in refused else []):
            try:
                at = datetime.fromisoformat(record["datetime"].rstrip("Z"))
            except (KeyError, TypeError, ValueError, AttributeError):
                continue
            key = (r.city, at.date(), at.strftime("%H:%M:%S"))
            new = ((r.run_ts, r.request_id, pos), record.get("temperature"), record.get("wind_speed"), record.get("wind_direction"))
            if key not in known and (key not in want or new[0] > want[key][0]):
                want[key] = new
    got = {(r.city, r.Date, r.Time): (r.Temperature, r.WindSpeed, r.WindDirection)
           for r in jobs.observation_history_backfill(spark, base).collect()}
    assert got == {k: v[1:] for k, v in want.items()} and got
    store = TableStore(spark, scratch)
    store.rewrite("observations", jobs.conform("observations", stored))
    ingest.ingest_observation_history(store, raw)
    filled = store.read("observations").count()
    ingest.ingest_observation_history(store, raw)
    assert store.read("observations").count() == filled == stored.count() + len(want)
