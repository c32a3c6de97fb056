"""Spark payload jobs against a plain-Python statement of them, on the test tables."""

import os

import pytest

from isobar.operators import forecasts, observations, payloads
from isobar.sources.tables import read_table
from tests import brute
from tests.compare import assert_same_rows, normalise, sort_key, rows_of_spark
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _base(scale):
    return os.path.join(data_dir(), scale)


def _sorted(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=sort_key)


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_matches_plain_python(spark, scale):
    raw = read_table(spark, _base(scale), "raw_payloads")
    expected = _sorted(brute.quarantine(brute.landed(_base(scale))))
    assert_same_rows(rows_of_spark(payloads.quarantine_payloads(raw)), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_rows_match_plain_python(spark, scale):
    raw = read_table(spark, _base(scale), "raw_payloads")
    got = forecasts.hourly_rows(raw)
    expected = brute.hourly_rows(brute.landed(_base(scale)),
                                 ["AccuWeather", "MetOffice", *brute.OM])
    assert_same_rows(rows_of_spark(got), _sorted(expected))


@pytest.mark.parametrize("scale", SCALES)
def test_city_observations_match_plain_python(spark, scale):
    raw = read_table(spark, _base(scale), "raw_payloads")
    got = observations.city_observations(raw)
    assert_same_rows(rows_of_spark(got), _sorted(brute.city_observations(brute.landed(_base(scale)))))


@pytest.mark.parametrize("scale", SCALES)
def test_station_stats_match_plain_python(spark, scale):
    raw = read_table(spark, _base(scale), "raw_payloads")
    got = observations.station_rain_stats(raw).select("request_id", "city", "run_ts", "max_rain",
                                                      "min_rain", "mean_rain")
    expected = [(k, *v) for k, v in brute.station_stats(brute.landed(_base(scale))).items()]
    assert_same_rows(rows_of_spark(got), _sorted(expected))


def _catalogue_audit(base):
    """Plain-Python catalogue audit: list counts from the catalogue, request
    outcomes from the landed rows, usable ids from the station statistics."""
    import pyarrow.parquet as pq
    networks = {"England": "DEFRA", "Wales": "NRW", "Scotland": "SEPA"}
    listed = {}
    for site in pq.read_table(f"{base}/city_sites.parquet").to_pylist():
        net = networks.get(site["country"])
        for pos, st in enumerate((site["rainfall_stations"] or []) if net else []):
            n, first = listed.get((site["city"], st, net), (0, pos))
            listed[(site["city"], st, net)] = (n + 1, min(first, pos))
    rows = brute.landed(base)
    usable = set(brute.station_stats(rows))
    used = {}
    for rid, r in rows.items():
        if r["kind"] != "gauge":
            continue
        key = (r["city"], r["station"], r["source"])
        req, fail, ok = used.get(key, (0, 0, 0))
        used[key] = (req + 1, fail + (r["status"] != 200), ok + (rid in usable))
    out = []
    for key in set(listed) | set(used):
        city, st, net = key
        n, first = listed.get(key, (0, None))
        req, fail, ok = used.get(key, (0, 0, 0))
        dead = st is not None and st.endswith("_")
        base_listed = dead and (city, st[:-1], net) in listed
        out.append((city, st, net, n, first, dead if st is not None else None, base_listed,
                    req, fail, ok, ok / req if req else None))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_catalogue_station_audit_matches_plain_python(spark, scale):
    from isobar import jobs
    got = jobs.catalogue_station_audit(spark, _base(scale))
    assert_same_rows(rows_of_spark(got), _sorted(_catalogue_audit(_base(scale))))


def _fetch_health(rows):
    groups = {}
    for r in rows.values():
        key = (r["source"], r["kind"], r["run_ts"].date())
        g = groups.setdefault(key, [0, 0, 0, 0, 0, [], 0])
        status = r["status"]
        g[0] += 1
        g[1] += status == 200
        g[2] += status is not None and status != 200
        g[3] += status is None
        g[4] += (r["attempts"] or 0) > 1
        if r["attempts"] is not None:
            g[5].append(r["attempts"])
        g[6] += brute.assess(r)[0] is None
    return [(s, k, d, g[0], g[1], g[2], g[3], g[4],
             sum(g[5]) / len(g[5]) if g[5] else None, g[6])
            for (s, k, d), g in groups.items()]


@pytest.mark.parametrize("scale", SCALES)
def test_fetch_health_matches_plain_python(spark, scale):
    from isobar import jobs
    got = jobs.fetch_health(spark, _base(scale))
    assert_same_rows(rows_of_spark(got), _sorted(_fetch_health(brute.landed(_base(scale)))))


def _station_availability(rows):
    groups = {}
    for r in rows.values():
        if r["kind"] != "gauge":
            continue
        key = (r["city"], r["station"], r["source"], r["run_ts"].date())
        g = groups.setdefault(key, [0, 0, 0])
        g[0] += 1
        g[1] += r["status"] is None or r["status"] != 200
        g[2] += brute.assess(r)[0] is None
    return [(*k, g[0], g[1], g[2], g[2] / g[0]) for k, g in groups.items()]


@pytest.mark.parametrize("scale", SCALES)
def test_station_availability_matches_plain_python(spark, scale):
    from isobar import jobs
    got = jobs.station_availability(spark, _base(scale))
    expected = _station_availability(brute.landed(_base(scale)))
    assert_same_rows(rows_of_spark(got), _sorted(expected))


def _reading_time(network, rec):
    from datetime import datetime as dt
    if not isinstance(rec, dict):
        return None
    if network == "SEPA":
        text = rec.get("Timestamp")
        try:
            return dt.strptime(text, "%d/%m/%Y %H:%M:%S") if isinstance(text, str) else None
        except ValueError:
            return None
    return brute.wall(rec.get("dateTime" if network == "DEFRA" else "time"))


def _gauge_staleness(rows):
    out = []
    for r in rows.values():
        if r["kind"] != "gauge":
            continue
        reason, _, recs = brute.assess(r)
        if reason:
            continue
        times = [_reading_time(r["source"], x) for x in recs]
        known = [t for t in times if t is not None]
        newest = max(known) if known else None
        age = None
        if newest is not None:
            age = int((r["run_ts"] - newest).total_seconds() // 60)
        last = times[-1]
        out.append((r["request_id"], r["city"], r["station"], r["source"], r["run_ts"], newest,
                    age, None if last is None else last == newest))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_gauge_staleness_matches_plain_python(spark, scale):
    from isobar import jobs
    got = jobs.gauge_staleness(spark, _base(scale))
    expected = _gauge_staleness(brute.landed(_base(scale)))
    assert_same_rows(rows_of_spark(got), _sorted(expected))


HORIZON = {("AccuWeather", "hourly"): 12, ("AccuWeather", "daily"): 5,
           ("OpenMeteo-ECMWF", "hourly"): 48, ("OpenMeteo-ECMWF", "daily"): 14,
           ("OpenMeteo-GFSHRRR", "hourly"): 48, ("OpenMeteo-GFSHRRR", "daily"): 14}
TIME_FIELD = {"AccuWeather": {"hourly": "DateTime", "daily": "Date"}}


def _forecast_horizon_audit(rows):
    out = []
    for r in rows.values():
        k, s = r["kind"], r["source"]
        if k not in ("hourly", "daily"):
            continue
        reason, doc, recs = brute.assess(r)
        if reason:
            continue
        if s in brute.OM:
            texts = doc[k]["time"]
        else:
            field = TIME_FIELD.get(s, {}).get(k, "time")
            texts = [brute.get(x, field) for x in recs]
        times = [brute.wall(t) for t in texts]
        if k == "daily":
            times = [t.replace(hour=0, minute=0, second=0, microsecond=0) for t in times]
        expected = HORIZON.get((s, k))
        n = len(texts)
        out.append((r["request_id"], r["city"], s, k, r["run_ts"], n, expected,
                    None if expected is None else n == expected, min(times), max(times)))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_forecast_horizon_audit_matches_plain_python(spark, scale):
    from isobar import jobs
    got = jobs.forecast_horizon_audit(spark, _base(scale))
    expected = _forecast_horizon_audit(brute.landed(_base(scale)))
    assert_same_rows(rows_of_spark(got), _sorted(expected))


def _clock_change_audit(rows):
    out = []
    for r in rows.values():
        k = r["kind"]
        if r["source"] != "AccuWeather" or k not in ("hourly", "daily"):
            continue
        reason, _, recs = brute.assess(r)
        if reason:
            continue
        texts = [brute.get(x, TIME_FIELD["AccuWeather"][k]) for x in recs]
        offsets = []
        for t in texts:
            m = brute.OFFSET.search(t)
            if m and m.group(1) not in offsets:
                offsets.append(m.group(1))
        seen, repeated = set(), 0
        for t in texts:
            w = brute.wall(t)
            repeated += w in seen
            seen.add(w)
        if len(offsets) > 1 or repeated > 0:
            out.append((r["request_id"], r["city"], k, r["run_ts"], tuple(offsets), repeated))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_clock_change_audit_matches_plain_python(spark, scale):
    from isobar import jobs
    got = jobs.clock_change_audit(spark, _base(scale))
    expected = _clock_change_audit(brute.landed(_base(scale)))
    assert_same_rows(rows_of_spark(got), _sorted(expected))


@pytest.mark.parametrize("scale", SCALES)
def test_daily_rows_match_plain_python(spark, scale):
    raw = read_table(spark, _base(scale), "raw_payloads")
    got = forecasts.daily_rows(raw)
    expected = brute.daily_rows(brute.landed(_base(scale)),
                                ["AccuWeather", "MetOffice", *brute.OM])
    assert_same_rows(rows_of_spark(got), _sorted(expected))


def _upsert_hourly(base):
    import pyarrow.parquet as pq
    rows = brute.landed(base)
    landed = brute.hourly_rows(rows, ["AccuWeather", "MetOffice", *brute.OM])
    best = {}
    for rid, pos, city, model, taken, d, t, *measures in landed:
        key = (city, model, taken, d, t)
        rank = (rows[rid]["run_ts"], rid, pos)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, measures)
    out = []
    for s in pq.read_table(f"{base}/hourly_forecast.parquet").to_pylist():
        key = (s["city"], s["model"], s["ForecastTaken"], s["Date"], s["Time"])
        if None in key or key not in best:
            out.append((str(s["id"]), "store", s["Date"], s["Time"], s["city"], s["model"],
                        s["ForecastTaken"], s["Temperature"], s["WindSpeed"], s["WindDirection"],
                        s["RainProbability"], s["RainVolume"]))
    for (city, model, taken, d, t), ((_, rid, pos), measures) in best.items():
        out.append((f"{rid}:{pos}", "landed", d, t, city, model, taken, *measures))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_hourly_store_matches_plain_python(spark, scale):
    from isobar import jobs
    got = jobs.upsert_hourly_store(spark, _base(scale))
    assert_same_rows(rows_of_spark(got), _sorted(_upsert_hourly(_base(scale))))


def _upsert_observations(base):
    import pyarrow.parquet as pq
    best = {}
    for row in brute.city_observations(brute.landed(base)):
        city, run, d, t, *measures = row
        key = (city, d, t)
        if key not in best or run > best[key][0]:
            best[key] = (run, measures)
    out = []
    for s in pq.read_table(f"{base}/observations.parquet").to_pylist():
        key = (s["city"], s["Date"], s["Time"])
        if None in key or key not in best:
            out.append((str(s["id"]), "store", s["Date"], s["Time"], s["city"], s["Temperature"],
                        s["WindSpeed"], s["WindDirection"], s["MaxRainfall"], s["MinRainfall"],
                        s["AvgRainfall"]))
    for (city, d, t), (run, measures) in best.items():
        ref = f"{city}|{run.strftime('%Y-%m-%d %H:%M:%S.%f')}"
        out.append((ref, "landed", d, t, city, *measures))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_observations_matches_plain_python(spark, scale):
    from isobar import jobs
    got = jobs.upsert_observations(spark, _base(scale))
    assert_same_rows(rows_of_spark(got), _sorted(_upsert_observations(_base(scale))))


def _upsert_daily(base):
    import pyarrow.parquet as pq
    rows = brute.landed(base)
    landed = brute.daily_rows(rows, ["AccuWeather", "MetOffice", *brute.OM])
    best = {}
    for rid, pos, city, model, taken, d, *measures in landed:
        key = (city, model, taken, d)
        rank = (rows[rid]["run_ts"], rid, pos)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, measures)
    out = []
    names = ["MinTemperature", "MaxTemperature", "WindSpeed", "WindDirection",
             "RainProbability", "RainVolume"]
    for s in pq.read_table(f"{base}/daily_forecast.parquet").to_pylist():
        key = (s["city"], s["model"], s["ForecastTaken"], s["Date"])
        if None in key or key not in best:
            out.append((str(s["id"]), "store", s["Date"], s["city"], s["model"],
                        s["ForecastTaken"], *[s[n] for n in names]))
    for (city, model, taken, d), ((_, rid, pos), measures) in best.items():
        out.append((f"{rid}:{pos}", "landed", d, city, model, taken, *measures))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_daily_store_matches_plain_python(spark, scale):
    from isobar import jobs
    got = jobs.upsert_daily_store(spark, _base(scale))
    assert_same_rows(rows_of_spark(got), _sorted(_upsert_daily(_base(scale))))


def test_merging_the_same_landing_again_changes_nothing(spark, scratch):
    from isobar import ingest
    from isobar.operators import store
    from isobar.plans.hourly_run import conform
    from isobar.sources.store import TableStore
    base = _base("odd")
    landed = forecasts.hourly_rows(read_table(spark, base, "raw_payloads"), keep_run_ts=True)
    new = ingest.forecast_store_rows(store.newest_landed(landed, store.HOURLY_KEY, store.NEWEST_RECORD), "hourly")
    tables = TableStore(spark, scratch)
    tables.rewrite("hourly_forecast", conform("hourly_forecast", read_table(spark, base, "hourly_forecast")))
    seen = []
    for _ in range(2):
        merged = store.replace_by_key(tables.read("hourly_forecast"), new, store.HOURLY_KEY)
        tables.rewrite("hourly_forecast", merged)
        seen.append(rows_of_spark(tables.read("hourly_forecast")))
    assert seen[0] == seen[1] and len(seen[0]) > new.count() > 0
