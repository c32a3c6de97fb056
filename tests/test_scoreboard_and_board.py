"""Scores that follow a stream, the corrected rain probability and the forecast board, by brute force."""

import math
import os
import random
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from isobar import jobs
from isobar.operators.verification import pool_adjacent_violators
from isobar.sources.store import TableStore
from isobar.streaming.scoreboard import start_scoreboard
from tests.fixtures import frame, row

AT = datetime(2025, 10, 26, 0)


def _landings():
    """Forecasts across the clock change, and observations of which a later run corrects some.  All made up."""
    rng, rows, pairs = random.Random(3), [], {}
    for run in range(6):
        start = AT + timedelta(hours=run - 3)
        offset = lambda t: "+01:00" if t < datetime(2025, 10, 26, 1) else "+00:00"
        local = lambda t: t + timedelta(hours=offset(t) == "+01:00")
        hours = [(start + timedelta(hours=h), rng.randrange(0, 80) / 4) for h in range(12)]
        rows.append(row(f"a{run}", "AccuWeather", "hourly", [
            {"DateTime": local(t).isoformat() + offset(t), "Temperature": {"Value": v}} for t, v in hours], run_ts=start))
        rows.append(row(f"o{run}", "OpenMeteo-ECMWF", "hourly", {"hourly": {
            "time": [t.strftime("%Y-%m-%dT%H:%M") for t, _ in hours], "temperature_2m": [v + 1 for _, v in hours]}}, run_ts=start))
        pairs[run] = hours
    seen = {}
    for i in range(14):
        at, value = AT + timedelta(hours=i % 9 - 2), rng.randrange(0, 80) / 4
        run_ts = AT + timedelta(minutes=rng.randrange(600))
        rows.append(row(f"w{i:02}", "MetOffice", "observation", [
            {"datetime": at.isoformat() + "Z", "temperature": value}], run_ts=run_ts))
        seen[at] = max(seen.get(at, (datetime.min, "", 0)), (run_ts, f"w{i:02}", value))
    errors = {}
    for hours in pairs.values():
        for at, value in hours:
            for model, forecast in (("AccuWeather", value), ("OpenMeteo-ECMWF", value + 1)):
                if at in seen:
                    errors.setdefault((model, at.date()), []).append(forecast - seen[at][2])
    return rows + rows[:3], {k: (len(e), sum(e) / len(e), sum(map(abs, e)) / len(e), math.sqrt(sum(x * x for x in e) / len(e)))
                             for k, e in errors.items()}


@pytest.mark.parametrize("batches, seed", [(1, 0), (4, 1), (6, 2)])
def test_scoreboard_is_the_same_in_any_order_and_after_restarts(spark, tmp_path, batches, seed):
    rows, want = _landings()
    random.Random(seed).shuffle(rows)
    for i in range(batches):
        frame(spark, rows[i::batches]).coalesce(1).write.parquet(f"{tmp_path}/landing/{i}")
        if i % 2 or i == batches - 1:  # stops and goes on from its checkpoint
            start_scoreboard(spark, f"{tmp_path}/landing/*", f"{tmp_path}/store", f"{tmp_path}/checkpoint",
                             max_files_per_trigger=1).awaitTermination()
    got = {(r.model, r.day): (r.n, r.bias, r.mae, r.rmse) for r in TableStore(spark, f"{tmp_path}/store").read("scoreboard").collect()}
    assert got.keys() == want.keys() and len(want) == 4
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_pooled_shares_minimise_squares():
    assert pool_adjacent_violators([10, 5, 5], [1, 2, 0]) == pytest.approx([0.1, 0.2, 0.2])
    rng = random.Random(8)
    for _ in range(200):
        n = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 12))]
        wet = [rng.randrange(0, k + 1) for k in n]
        mean = lambda a, b: sum(wet[a:b + 1]) / sum(n[a:b + 1])
        best = [max(min(mean(a, b) for b in range(i, len(n))) for a in range(i + 1)) for i in range(len(n))]
        assert pool_adjacent_violators(n, wet) == pytest.approx(best)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corrected_probabilities_keep_both_laws(spark, folder):
    rows = jobs.rain_probability_correction(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).toPandas()
    assert len(rows) > 0
    for _, model in rows.sort_values("RainProbability").groupby("model"):
        assert model.corrected.is_monotonic_increasing and model.corrected.between(0, 1).all()
        assert (model.corrected * model.n).sum() == pytest.approx((model.observed_share * model.n).sum())


@pytest.mark.parametrize("folder, as_of", [("sf0.001", datetime(2025, 10, 25, 2, 1)), ("odd", datetime(2025, 10, 24, 20, 1))])
def test_board_shows_the_newest_forecast_of_each_model(spark, folder, as_of):
    base, uk, utc = os.path.join(os.environ["TEST_DATA_DIR"], folder), ZoneInfo("Europe/London"), ZoneInfo("UTC")
    now = as_of.replace(tzinfo=uk).astimezone(utc).replace(tzinfo=None)
    newest = {}
    for r in spark.read.parquet(f"{base}/hourly_forecast.parquet").collect():
        if r.Date is None or r.Time is None or r.ForecastTaken > as_of:
            continue
        at = datetime.fromisoformat(f"{r.Date} {r.Time}")
        if r.model == "AccuWeather":
            ways = {at.replace(tzinfo=uk, fold=f).astimezone(utc) for f in (0, 1)}
            if len(ways) > 1:
                continue  # repeated or skipped
            at = ways.pop().replace(tzinfo=None)
        key = (r.city, at, r.model)
        if now < at <= now + timedelta(hours=48) and (key not in newest or (r.ForecastTaken, r.id) > newest[key][:2]):
            newest[key] = (r.ForecastTaken, r.id, r)
    board = {}
    for (city, at, model), (_, _, r) in newest.items():
        board.setdefault((city, at), {})[model] = r
    mean = lambda values: sum(v) / len(v) if (v := [x for x in values if x is not None]) else None
    rows = jobs.city_forecast_board(spark, base, as_of).collect()
    assert {(r.city, r.valid_at) for r in rows} == set(board) and rows
    for r in rows:
        of = board[r.city, r.valid_at]
        temperature = lambda model: of[model].Temperature if model in of else None
        wind = [x.WindSpeed / (1 if m == "MetOffice" else 3.6) if x.WindSpeed is not None else None for m, x in of.items()]
        assert r.models == len(of)
        assert (r.accuweather, r.ecmwf, r.gfs, r.metoffice) == tuple(map(temperature, (
            "AccuWeather", "OpenMeteo-ECMWF", "OpenMeteo-GFSHRRR", "MetOffice")))
        for got, want in ((r.temperature, mean([x.Temperature for x in of.values()])), (r.wind_speed, mean(wind)),
                          (r.rain_volume, mean([x.RainVolume for x in of.values()])),
                          (r.rain_probability, mean([x.RainProbability for x in of.values()]))):
            assert got is want is None or got == pytest.approx(want)
