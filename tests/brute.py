"""A plain-Python statement of the payload jobs, one request at a time.

Used only to cross-check the Spark jobs on the test tables: it reads every
landed row with ``json`` and ``re`` and builds the expected rows directly.
"""

from __future__ import annotations

import json
import re
from datetime import date, datetime

import pyarrow.parquet as pq

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$")
ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
OFFSET = re.compile(r"(Z|[+-]\d{2}:\d{2})$")
DECIMAL = re.compile(r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$")
OM = ["OpenMeteo-ECMWF", "OpenMeteo-GFSHRRR"]
OM_FIELDS = {
    "hourly": {"Temperature": "temperature_2m", "WindSpeed": "wind_speed_10m",
               "WindDirection": "wind_direction_10m",
               "RainProbability": "precipitation_probability", "RainVolume": "rain"},
    "daily": {"MinTemperature": "temperature_2m_min", "MaxTemperature": "temperature_2m_max",
              "WindSpeed": "wind_speed_10m_max", "WindDirection": "wind_direction_10m_dominant",
              "RainProbability": "precipitation_probability_max", "RainVolume": "rain_sum"},
}


def landed(base: str) -> dict[str, dict]:
    """One row per request id (copies are identical)."""
    rows = pq.read_table(f"{base}/raw_payloads.parquet").to_pylist()
    return {r["request_id"]: r for r in rows}


def wall(text):
    if not isinstance(text, str):
        return None
    t = OFFSET.sub("", text)
    for fmt in ("%Y-%m-%dT%H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%dT%H:%M", "%Y-%m-%d"):
        try:
            return datetime.strptime(t, fmt)
        except ValueError:
            pass
    return None


def valid_time(text, allow_date):
    if not isinstance(text, str):
        return False
    ok = bool(ISO.match(text)) or (allow_date and bool(ISO_DATE.match(text)))
    return ok and wall(text) is not None


def num(v):
    if isinstance(v, bool) or v is None:
        return float(v) if isinstance(v, bool) else None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def get(d, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(d, list) or len(d) <= p:
                return None
            d = d[p]
        else:
            if not isinstance(d, dict):
                return None
            d = d.get(p)
    return d


def records(r, doc):
    s, k = r["source"], r["kind"]
    if (s, k) in {("AccuWeather", "hourly"), ("MetOffice", "observation"), ("SEPA", "gauge")}:
        return doc if isinstance(doc, list) else None
    path = {("AccuWeather", "daily"): ("DailyForecasts",),
            ("MetOffice", "hourly"): ("features", 0, "properties", "timeSeries"),
            ("MetOffice", "daily"): ("features", 0, "properties", "timeSeries"),
            ("DEFRA", "gauge"): ("items",), ("NRW", "gauge"): ("parameterReadings",)}.get((s, k))
    if path is None:
        return None
    value = get(doc, *path)
    return value if isinstance(value, list) else None


def gauge_values(r, recs):
    if r["source"] == "SEPA":
        out = []
        for x in recs:
            v = x.get("Value") if isinstance(x, dict) else None
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                v = str(v)
            out.append(float(v.strip()) if isinstance(v, str) and DECIMAL.match(v) else None)
        return out
    return [num(x.get("value")) if isinstance(x, dict) else None for x in recs]


def assess(r):
    """(reason, doc, records) for one landed row."""
    if r["status"] != 200:
        return "status", None, None
    body = r["body"]
    if body is None or body.strip() == "":
        return "no_body", None, None
    try:
        doc = json.loads(body)
    except ValueError:
        return "bad_json", None, None
    s, k = r["source"], r["kind"]
    if s in OM and k in OM_FIELDS:
        block = doc.get(k) if isinstance(doc, dict) else None
        if not isinstance(block, dict):
            return "bad_shape", doc, None
        times = block.get("time") if isinstance(block.get("time"), list) else []
        if not times:
            return "empty", doc, None
        for f in OM_FIELDS[k].values():
            if isinstance(block.get(f), list) and len(block[f]) != len(times):
                return "ragged", doc, None
        if not all(valid_time(t, k == "daily") for t in times):
            return "bad_time", doc, None
        return None, doc, None
    recs = records(r, doc)
    if recs is None:
        return "bad_shape", doc, None
    if not recs:
        return "empty", doc, recs
    if k in ("hourly", "daily"):
        field = {"AccuWeather": "DateTime" if k == "hourly" else "Date"}.get(s, "time")
        if not all(valid_time(get(x, field), k == "daily") for x in recs):
            return "bad_time", doc, recs
    if k == "observation" and not valid_time(get(recs[-1], "datetime"), False):
        return "bad_time", doc, recs
    if k == "gauge" and any(v is None for v in gauge_values(r, recs)[-4:]):
        return "bad_value", doc, recs
    return None, doc, recs


def quarantine(rows):
    out = []
    for r in rows.values():
        reason, _, _ = assess(r)
        if reason:
            out.append((r["request_id"], r["city"], r["source"], r["kind"], r["station"],
                        r["run_ts"], r["status"], reason))
    return out


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


HOURLY_PATHS = {
    "AccuWeather": ("DateTime", ("Temperature", "Value"), ("Wind", "Speed", "Value"),
                    ("Wind", "Direction", "Degrees"), ("RainProbability",), ("Rain", "Value")),
    "MetOffice": ("time", ("screenTemperature",), ("windSpeed10m",), ("windDirectionFrom10m",),
                  ("probOfPrecipitation",), ("totalPrecipAmount",)),
}


def hourly_rows(rows, sources):
    out = []
    for r in rows.values():
        if r["kind"] != "hourly" or r["source"] not in sources:
            continue
        reason, doc, recs = assess(r)
        if reason:
            continue
        base = (r["request_id"], r["city"], r["source"], _hour(r["run_ts"]))
        if r["source"] in OM:
            block = doc["hourly"]
            for i, t in enumerate(block["time"]):
                vals = []
                for name in ["Temperature", "WindSpeed", "WindDirection", "RainProbability",
                             "RainVolume"]:
                    arr = block.get(OM_FIELDS["hourly"][name])
                    vals.append(num(arr[i]) if isinstance(arr, list) and i < len(arr) else None)
                w = wall(t)
                out.append((base[0], i, *base[1:], w.date(), w.strftime("%H:%M:%S"), *vals))
        else:
            tf, *paths = HOURLY_PATHS[r["source"]]
            for i, x in enumerate(recs):
                w = wall(get(x, tf))
                out.append((base[0], i, *base[1:], w.date(), w.strftime("%H:%M:%S"),
                            *[num(get(x, *p)) for p in paths]))
    return out


DAILY_PATHS = {
    "AccuWeather": ("Date", ("Temperature", "Minimum", "Value"), ("Temperature", "Maximum", "Value"),
                    ("Day", "Wind", "Speed", "Value"), ("Day", "Wind", "Direction", "Degrees"),
                    ("Day", "RainProbability"), ("Day", "Rain", "Value")),
}


def daily_rows(rows, sources):
    out = []
    for r in rows.values():
        if r["kind"] != "daily" or r["source"] not in sources:
            continue
        reason, doc, recs = assess(r)
        if reason:
            continue
        base = (r["request_id"], r["city"], r["source"], _hour(r["run_ts"]))
        if r["source"] in OM:
            block = doc["daily"]
            for i, t in enumerate(block["time"]):
                vals = []
                for name in ["MinTemperature", "MaxTemperature", "WindSpeed", "WindDirection",
                             "RainProbability", "RainVolume"]:
                    arr = block.get(OM_FIELDS["daily"][name])
                    vals.append(num(arr[i]) if isinstance(arr, list) and i < len(arr) else None)
                out.append((base[0], i, *base[1:], wall(t).date(), *vals))
        elif r["source"] == "MetOffice":
            for i, x in enumerate(recs):
                probs = [p for p in (num(get(x, "dayProbabilityOfPrecipitation")),
                                     num(get(x, "nightProbabilityOfPrecipitation"))) if p is not None]
                out.append((base[0], i, *base[1:], wall(get(x, "time")).date(),
                            num(get(x, "nightMinScreenTemperature")),
                            num(get(x, "dayMaxScreenTemperature")),
                            num(get(x, "midday10MWindSpeed")), num(get(x, "midday10MWindDirection")),
                            max(probs) if probs else None, None))
        else:
            tf, *paths = DAILY_PATHS[r["source"]]
            for i, x in enumerate(recs):
                out.append((base[0], i, *base[1:], wall(get(x, tf)).date(),
                            *[num(get(x, *p)) for p in paths]))
    return out


def station_stats(rows):
    out = {}
    for r in rows.values():
        if r["kind"] != "gauge":
            continue
        reason, doc, recs = assess(r)
        if reason:
            continue
        last = gauge_values(r, recs)[-4:]
        out[r["request_id"]] = (r["city"], r["run_ts"], max(last), min(last), sum(last) / len(last))
    return out


def city_observations(rows):
    stats = station_stats(rows)
    by_run = {}
    for city, run, mx, mn, mean in stats.values():
        by_run.setdefault((city, run), []).append((mx, mn, mean))
    out = []
    for r in rows.values():
        if r["kind"] != "observation":
            continue
        reason, doc, recs = assess(r)
        if reason:
            continue
        last = recs[-1]
        w = wall(last.get("datetime"))
        st = by_run.get((r["city"], r["run_ts"]), [])
        rain = ((max(s[0] for s in st), min(s[1] for s in st), sum(s[2] for s in st) / len(st))
                if st else (None, None, None))
        wd = last.get("wind_direction")
        out.append((r["city"], r["run_ts"], w.date(), w.strftime("%H:%M:%S"),
                    num(last.get("temperature")), num(last.get("wind_speed")),
                    None if wd is None else str(wd), *rain))
    return out


__all__ = ["landed", "quarantine", "hourly_rows", "daily_rows", "station_stats", "city_observations",
           "date"]
