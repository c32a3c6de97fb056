"""Approximate aggregates within their stated error bounds, and the model
blend against a direct least-squares solve, on the test tables."""

import math
import os

import duckdb
import numpy as np
import pytest

from isobar import jobs
from isobar.operators.sql import reference_sql
from tests.compare import TABLES
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]
EPS = 1e-9


def _base(scale):
    return os.path.join(data_dir(), scale)


def _duck(base):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _q(sorted_values, x):
    """Smallest value with at least x * n values less than or equal to it."""
    n = len(sorted_values)
    k = max(1, math.ceil(min(max(x, 0.0), 1.0) * n - EPS))
    return sorted_values[k - 1]


def _within(v, values, q):
    return _q(values, q - 0.01) - EPS <= v <= _q(values, q + 0.01) + EPS


PAIRS_SQL = """
WITH observed AS (
    SELECT city, "Date", "Time", avg(CAST(Temperature AS DOUBLE)) AS o
    FROM observations GROUP BY city, "Date", "Time"
    HAVING avg(CAST(Temperature AS DOUBLE)) IS NOT NULL
)
SELECT h.model, abs(CAST(h.Temperature AS DOUBLE) - o.o) AS e
FROM hourly_forecast h
JOIN observed o ON h.city = o.city AND h."Date" = o."Date" AND h."Time" = o."Time"
WHERE h.Temperature IS NOT NULL
  AND floor((epoch_us(h."Date" + TRY_CAST(h."Time" AS TIME)) - epoch_us(h.ForecastTaken))
            / 3600000000.0) BETWEEN 0 AND 47
"""


@pytest.mark.parametrize("scale", SCALES)
def test_error_quantiles_within_bounds(spark, scale):
    groups = {}
    for model, e in _duck(_base(scale)).sql(PAIRS_SQL).fetchall():
        groups.setdefault(model, []).append(e)
    rows = jobs.approx_error_quantiles(spark, _base(scale)).collect()
    assert {r["model"] for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[r["model"]])
        assert r["n"] == len(values)
        assert 0 <= r["p50"] <= r["p90"]
        assert _within(r["p50"], values, 0.5) and _within(r["p90"], values, 0.9)


@pytest.mark.parametrize("scale", SCALES)
def test_rain_quantiles_within_bounds(spark, scale):
    groups = {}
    sql = ("SELECT city, model, CAST(RainVolume AS DOUBLE) FROM hourly_forecast "
           "WHERE RainVolume IS NOT NULL")
    for city, model, v in _duck(_base(scale)).sql(sql).fetchall():
        groups.setdefault((city, model), []).append(v)
    rows = jobs.approx_rain_quantiles(spark, _base(scale)).collect()
    assert {(r["city"], r["model"]) for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[(r["city"], r["model"])])
        members = set(values)
        assert r["n"] == len(values)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert r[name] in members and _within(r[name], values, q)


@pytest.mark.parametrize("scale", SCALES)
def test_reporting_stations_within_bounds(spark, scale):
    from pyspark.sql import functions as F
    stats = jobs.station_rain_stats(spark, _base(scale))
    exact = {r["day"]: r["n"] for r in stats.groupBy(F.to_date("run_ts").alias("day"))
             .agg(F.countDistinct("city", "station").alias("n")).collect()}
    got = {r["day"]: r["stations"] for r in jobs.approx_reporting_stations(spark, _base(scale))
           .collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, 0.05 * n)


BLEND_SQL = """
WITH latest AS ({latest}),
observed AS (
    SELECT city, "Date", "Time", avg(CAST(Temperature AS DOUBLE)) AS o
    FROM observations GROUP BY city, "Date", "Time"
    HAVING avg(CAST(Temperature AS DOUBLE)) IS NOT NULL
), wide AS (
    SELECT city, "Date", "Time",
           max(Temperature) FILTER (WHERE model = 'AccuWeather') AS t0,
           max(Temperature) FILTER (WHERE model = 'OpenMeteo-ECMWF') AS t1,
           max(Temperature) FILTER (WHERE model = 'OpenMeteo-GFSHRRR') AS t2,
           max(Temperature) FILTER (WHERE model = 'MetOffice') AS t3
    FROM latest GROUP BY city, "Date", "Time"
)
SELECT w.t0, w.t1, w.t2, w.t3, o.o
FROM wide w JOIN observed o USING (city, "Date", "Time")
WHERE w.t0 IS NOT NULL AND w.t1 IS NOT NULL AND w.t2 IS NOT NULL AND w.t3 IS NOT NULL
"""
MODELS = ["AccuWeather", "OpenMeteo-ECMWF", "OpenMeteo-GFSHRRR", "MetOffice"]


@pytest.mark.parametrize("scale", SCALES)
def test_blend_matches_least_squares(spark, scale):
    sql = BLEND_SQL.format(latest=reference_sql("latest_hourly_vintage"))
    samples = np.array(_duck(_base(scale)).sql(sql).fetchall(), dtype=float)
    x = np.column_stack([np.ones(len(samples)), samples[:, :4]])
    coef, *_ = np.linalg.lstsq(x, samples[:, 4], rcond=None)
    expected = dict(zip(["intercept", *MODELS], coef))
    rows = jobs.model_blend_weights(spark, _base(scale)).collect()
    assert {r["term"] for r in rows} == set(expected)
    for r in rows:
        assert r["n"] == len(samples)
        assert r["weight"] == pytest.approx(expected[r["term"]], rel=1e-6, abs=1e-6)
