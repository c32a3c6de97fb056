"""Rain events, gauge and model comparisons and the run audit against plain Python over small random rows."""

import math
import os
import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from isobar import jobs
from isobar.operators.gauges import neighbour_check
from isobar.operators.rain import rain_event_warnings, rain_events
from isobar.operators.verification import model_head_to_head
from tests.compare import assert_same_rows, normalise, rows_of_spark, sort_key

DAY = datetime(2025, 6, 1)
HISTORY = "city string, station string, network string, read_at timestamp_ntz, rain double, run_ts timestamp_ntz"
HOURLY = ("id long, Date date, Time string, city string, model string, ForecastTaken timestamp_ntz, Temperature float, "
          "RainProbability float")


def _sorted(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=sort_key)


def _hours(n):
    return timedelta(hours=n)


def _history(seed, days=6):
    """Made-up readings of three gauges in one city and one in another, with gaps."""
    rng = random.Random(seed)
    rows = []
    for city, station in (("A", "1"), ("A", "2"), ("A", "2_"), ("B", "1")):
        for day in range(days):
            wet, short = rng.random() < 0.5, rng.random() < 0.2
            for quarter in range(96 - 8 * short):
                rain = rng.choice([0.25, 0.5]) if wet and rng.random() < 0.05 else 0.0
                rows.append((city, station, "NRW", DAY + timedelta(days=day, minutes=15 * quarter), rain, DAY))
    return rows


def test_events_follow_their_definition(spark):
    wet = [(h, 1.0) for h in (1, 2, 8, 15)]
    rows = [("A", "1", "NRW", DAY + _hours(h), r, DAY) for h, r in wet] + [("A", "2", "NRW", DAY + _hours(1), 0.0, DAY)]
    got = rain_events(spark.createDataFrame(rows, HISTORY)).orderBy("started_at").collect()
    assert [tuple(r) for r in got] == [("A", DAY + _hours(1), DAY + _hours(9), 3, 2.5, 1.0),
                                       ("A", DAY + _hours(15), DAY + _hours(16), 1, 1.0, 1.0)]


@pytest.mark.parametrize("seed", [1, 2])
def test_events_equal_a_plain_scan(spark, seed):
    rows = _history(seed)
    gauges, cities = defaultdict(float), defaultdict(list)
    for city, station, _, at, rain, _ in rows:
        gauges[city, station, at.replace(minute=0)] += rain
    for (city, _, hour), rain in gauges.items():
        cities[city, hour].append(rain)
    want = []
    for (city, hour), values in sorted(cities.items()):
        rain = sum(values) / len(values)
        if rain > 0:
            if not want or want[-1][0] != city or hour - want[-1][2] > _hours(5):
                want.append([city, hour, hour, 0, 0.0, 0.0])
            event = want[-1]
            event[2:] = [hour + _hours(1), event[3] + 1, event[4] + rain, max(event[5], rain)]
    assert len(want) > 3
    assert_same_rows(rows_of_spark(rain_events(spark.createDataFrame(rows, HISTORY))), _sorted(want))


@pytest.mark.parametrize("seed", [1, 2])
def test_neighbours_equal_plain_pairs(spark, seed):
    rows, readings = _history(seed, 20), defaultdict(list)
    for city, station, network, at, rain, _ in rows:
        readings[city, station, network, at.date()].append((at.hour, rain))
    totals = {k: sum(r for _, r in v) for k, v in readings.items() if len({h for h, _ in v}) == 24}
    found = defaultdict(list)
    for (city, station, network, day), total in totals.items():
        others = [t for (c, s, n, d), t in totals.items() if (c, d) == (city, day) and (s, n) != (station, network)]
        if others:
            found[city, station, network].append((total, sum(others) / len(others), total == 0 and min(others) > 0,
                                                  total > 0 and max(others) == 0))
    want = []
    for gauge, days in found.items():
        rain, neighbours, missed, lone = map(sum, zip(*days))
        want.append((*gauge, len(days), float(rain), float(neighbours), rain / neighbours if neighbours else None, missed, lone))
    assert len(want) == 3
    assert_same_rows(rows_of_spark(neighbour_check(spark.createDataFrame(rows, HISTORY))), _sorted(want))


def test_warnings_are_kept_up_to_the_newest_issue(spark):
    start = DAY + _hours(12)
    issue = lambda i, ahead, p, model="m": (i, start.date(), "12:00:00", "A", model, start - _hours(ahead), 1.0, p)
    hourly = spark.createDataFrame(
        [issue(1, 6, 60.0), issue(2, 5, 40.0), issue(3, 4, 10.0), issue(4, 4, 70.0), issue(5, 3, 80.0), issue(6, 0, 0.0),
         issue(7, 2, None), issue(8, 2, 90.0, "late"), issue(9, 1, 20.0, "late"), issue(10, 9, 50.0, "all")], HOURLY)
    events = spark.createDataFrame([("A", start), ("B", start)], "city string, started_at timestamp_ntz")
    got = {r.model: (r.issues, r.warned_at, r.lead_hours) for r in rain_event_warnings(events, hourly).collect()}
    assert got == {"m": (4, start - _hours(4), 4), "late": (2, None, None), "all": (1, start - _hours(9), 9)}


def test_models_are_compared_on_common_cases(spark):
    rng = random.Random(3)
    models, rows, temperature, seen = ["AccuWeather", "MetOffice", "OpenMeteo-ECMWF"], [], {}, {}
    for hour in range(0, 96, 3):
        valid = DAY + _hours(hour)
        seen["A", valid] = rng.uniform(5, 20)
        for lead in (-1, 0, 2, 7):
            for model in models:
                for _ in range(rng.randrange(3)):
                    value = rng.choice([None, seen["A", valid] + rng.choice([0.5, 1.0, -0.5, 2.0])])
                    rows.append((len(rows), valid.date(), valid.strftime("%H:%M:%S"), "A", model, valid - _hours(lead), value, None))
                    if value is not None and lead > 0:
                        temperature[valid, lead, model] = value
    obs = spark.createDataFrame([(c, t.date(), t.strftime("%H:%M:%S"), v) for (c, t), v in seen.items()],
                                "city string, Date date, Time string, Temperature double")
    want = []
    for i, a in enumerate(models):
        for b in models[i + 1:]:
            errors = [(v.date(), *(abs(temperature[v, lead, m] - seen["A", v]) for m in (a, b)))
                      for v, lead, m in temperature if m == a and (v, lead, b) in temperature]
            days = defaultdict(list)
            for day, x, y in errors:
                days[day].append(x - y)
            means = [statistics.mean(v) for v in days.values()]
            want.append((a, b, len(errors), statistics.mean(x for _, x, _ in errors), statistics.mean(y for *_, y in errors),
                         sum(y - x >= 0.001 for _, x, y in errors), sum(x - y >= 0.001 for _, x, y in errors), len(days),
                         statistics.mean(means), statistics.mean(means) / (statistics.stdev(means) / math.sqrt(len(means)))))
    got = rows_of_spark(model_head_to_head(spark.createDataFrame(rows, HOURLY), obs))
    for row, expected in zip(got, _sorted(want), strict=True):
        assert row[:2] == expected[:2] and row[2:] == pytest.approx(expected[2:], rel=1e-4, abs=1e-5)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_run_audit_follows_every_planned_forecast(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    table = lambda name: spark.read.parquet(f"{base}/{name}.parquet")
    hour = lambda t: t.replace(minute=0, second=0, microsecond=0)
    raw = table("raw_payloads").drop("body").collect()
    refused = {r.request_id for r in jobs.quarantine_payloads(spark, base).collect()}
    requests, records, stored = defaultdict(set), defaultdict(int), defaultdict(int)
    for r in raw:
        requests[hour(r.run_ts), r.city, r.source, r.kind].add(r.request_id)
    for kind in ("hourly", "daily"):
        for r in getattr(jobs, f"{kind}_forecast_rows")(spark, base).collect():
            records[r.ForecastTaken, r.city, r.model, kind] += 1
        for r in table(f"{kind}_forecast").collect():
            stored[r.ForecastTaken, r.city, r.model, kind] += 1
    cities, hours = {r.city for r in table("city_sites").collect()}, {hour(r.run_ts) for r in raw}
    got = jobs.forecast_run_audit(spark, base).collect()
    assert len(got) == len(cities) * len(hours) * 8 == len({r[:4] for r in got})
    for r in got:
        sent = requests[r[:4]]
        assert tuple(r[4:8]) == (len(sent), len(sent - refused), records[r[:4]], stored[r[:4]])
        assert r.state == ("not_landed" if not sent else "rejected" if not sent - refused else "not_stored" if not r.stored
                           else "short" if r.stored < r.records else "surplus" if r.stored > r.records else "stored")
