"""Golden cases for payload checks and normalisers, on hand-written payloads."""

from datetime import date, datetime

import pytest

from isobar.operators import audits, forecasts, observations, payloads
from tests import fixtures as fx


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


HOURLY = ["Date", "Time", "Temperature", "WindSpeed", "WindDirection", "RainProbability",
          "RainVolume"]
DAILY = ["Date", "MinTemperature", "MaxTemperature", "WindSpeed", "WindDirection",
         "RainProbability", "RainVolume"]


def test_accuweather_hourly_keeps_wall_clock_and_nulls_missing(spark):
    raw = fx.frame(spark, [fx.row("a1", "AccuWeather", "hourly", fx.ACCU_HOURLY)])
    out = forecasts.accuweather_hourly(raw)
    assert _rows(out, HOURLY) == [
        (date(2025, 6, 1), "00:00:00", 12.5, 9.25, 225.0, 40.0, 0.5),
        (date(2025, 6, 1), "01:00:00", 12.0, 7.5, None, 0.0, 0.0)]
    first = out.where("pos = 0").first()
    assert first["ForecastTaken"] == datetime(2025, 6, 1, 13, 0)
    assert first["model"] == "AccuWeather"


def test_accuweather_daily_uses_day_half(spark):
    raw = fx.frame(spark, [fx.row("a2", "AccuWeather", "daily", fx.ACCU_DAILY)])
    assert _rows(forecasts.accuweather_daily(raw), DAILY) == [
        (date(2025, 6, 1), 9.0, 18.5, 14.0, 270.0, 25.0, 1.25)]


def test_openmeteo_hourly_transposes_arrays(spark):
    raw = fx.frame(spark, [fx.row("o1", "OpenMeteo-ECMWF", "hourly", fx.OM_HOURLY)])
    out = forecasts.openmeteo_hourly(raw)
    assert _rows(out, HOURLY) == [
        (date(2025, 6, 1), "23:00:00", 11.5, 8.0, 350.0, 10.0, 0.0),
        (date(2025, 6, 2), "00:00:00", 11.0, 8.5, 5.0, None, 0.25)]
    assert {r["model"] for r in out.collect()} == {"OpenMeteo-ECMWF"}


def test_openmeteo_daily(spark):
    raw = fx.frame(spark, [fx.row("o2", "OpenMeteo-GFSHRRR", "daily", fx.OM_DAILY)])
    assert _rows(forecasts.openmeteo_daily(raw), DAILY) == [
        (date(2025, 6, 1), 8.5, 19.0, 21.0, 240.0, 60.0, 2.5)]


def test_metoffice_hourly_first_feature_only(spark):
    raw = fx.frame(spark, [fx.row("m1", "MetOffice", "hourly", fx.MO_HOURLY)])
    assert _rows(forecasts.metoffice_hourly(raw), HOURLY) == [
        (date(2025, 6, 1), "13:00:00", 16.25, 4.5, 200.0, 55.0, 0.75),
        (date(2025, 6, 1), "14:00:00", 17.0, 5.0, 210.0, 5.0, None)]


def test_metoffice_daily_larger_probability_and_no_volume(spark):
    raw = fx.frame(spark, [fx.row("m2", "MetOffice", "daily", fx.MO_DAILY)])
    assert _rows(forecasts.metoffice_daily(raw), DAILY) == [
        (date(2025, 5, 31), 7.0, 17.0, 3.0, 180.0, 30.0, None),
        (date(2025, 6, 1), 9.0, 18.0, 4.0, 190.0, 70.0, None)]


def test_latest_observation_is_last_by_position(spark):
    raw = fx.frame(spark, [fx.row("ob", "MetOffice", "observation", fx.OBSERVATION)])
    out = observations.latest_observation(raw)
    assert _rows(out, ["Date", "Time", "Temperature", "WindSpeed", "WindDirection"]) == [
        (date(2025, 6, 1), "12:00:00", 15.5, 3.5, "SSW")]


@pytest.mark.parametrize("source,body,expected", [
    ("DEFRA", fx.DEFRA, (1.0, 0.0, 0.5)),
    ("NRW", fx.NRW, (3.0, 2.0, 2.5)),
    ("SEPA", fx.SEPA, (1.0, 0.0, 0.5)),
])
def test_station_stats_over_last_four(spark, source, body, expected):
    raw = fx.frame(spark, [fx.row("g", source, "gauge", body, station="007")])
    out = observations.station_rain_stats(raw)
    assert _rows(out, ["max_rain", "min_rain", "mean_rain"]) == [expected]


def test_last_readings_by_position(spark):
    raw = fx.frame(spark, [fx.row("g1", "DEFRA", "gauge", fx.DEFRA, station="1"),
                           fx.row("g2", "NRW", "gauge", fx.NRW, station="2")])
    got = {r["request_id"]: (r["last_values"], r["n_last"])
           for r in observations.last_readings(raw).collect()}
    assert got == {"g1": ([0.0, 0.5, 1.0, 0.5], 4), "g2": ([2.0, 3.0], 2)}


def test_sepa_text_values(spark):
    raw = fx.frame(spark, [fx.row("s", "SEPA", "gauge", fx.SEPA, station="11")])
    got = observations.gauge_sepa(raw).first()
    assert got["values"] == [None, 0.25, 0.0, 0.75, 1.0] and got["n"] == 5


def test_city_rain_is_mean_of_station_means(spark):
    raw = fx.frame(spark, [
        fx.row("obs", "MetOffice", "observation", fx.OBSERVATION),
        fx.row("g1", "DEFRA", "gauge", {"items": [{"value": v} for v in [0, 0.5, 1, 0.5]]},
               station="1"),
        fx.row("g2", "DEFRA", "gauge", {"items": [{"value": v} for v in [2, 3]]}, station="2"),
        fx.row("g3", "DEFRA", "gauge", None, station="3", status=500),
    ])
    stats = observations.city_rain_stats(raw).first()
    assert (stats["stations_requested"], stats["stations_used"]) == (3, 2)
    row = observations.city_observations(raw).first()
    assert (row["MaxRainfall"], row["MinRainfall"], row["AvgRainfall"]) == (3.0, 0.0, 1.5)


def test_observation_without_usable_gauge_has_null_rain(spark):
    raw = fx.frame(spark, [
        fx.row("obs", "MetOffice", "observation", fx.OBSERVATION),
        fx.row("g", "DEFRA", "gauge", {"items": [{"value": 1}, {"value": None}]}, station="1"),
    ])
    rows = observations.city_observations(raw).collect()
    assert len(rows) == 1 and rows[0]["AvgRainfall"] is None


def test_failed_observation_gives_no_row(spark):
    raw = fx.frame(spark, [
        fx.row("obs", "MetOffice", "observation", None, status=503),
        fx.row("g", "DEFRA", "gauge", fx.DEFRA, station="1"),
    ])
    assert observations.city_observations(raw).count() == 0


def test_copies_of_a_request_count_once(spark):
    one = fx.row("a1", "AccuWeather", "hourly", fx.ACCU_HOURLY)
    raw = fx.frame(spark, [one, one])
    assert forecasts.accuweather_hourly(raw).count() == 2
    assert payloads.quarantine_payloads(fx.frame(spark, [
        fx.row("x", "DEFRA", "gauge", None, status=500)] * 2)).count() == 1


@pytest.mark.parametrize("row,reason", [
    (fx.row("r1", "DEFRA", "gauge", None, status=None, error="timeout"), "status"),
    (fx.row("r2", "DEFRA", "gauge", "oops", status=404), "status"),
    (fx.row("r3", "DEFRA", "gauge", "   "), "no_body"),
    (fx.row("r4", "AccuWeather", "hourly", '[{"DateTime": "2025-06-01T00:00'), "bad_json"),
    (fx.row("r14", "DEFRA", "gauge", '{"items": [{"value": 1}]} x'), "bad_json"),
    (fx.row("r15", "SEPA", "gauge", '[{"Value": "1"}],[{"Value": "1"}]'), "bad_json"),
    (fx.row("r16", "SEPA", "gauge", '[{"Value": "1"}]] , [2'), "bad_json"),
    (fx.row("r17", "DEFRA", "gauge", "null"), "bad_shape"),
    (fx.row("r5", "AccuWeather", "hourly", {"Code": "ServiceUnavailable"}), "bad_shape"),
    (fx.row("r6", "MetOffice", "observation", []), "empty"),
    (fx.row("r7", "DEFRA", "gauge", {"items": []}), "empty"),
    (fx.row("r8", "OpenMeteo-ECMWF", "hourly",
            {"hourly": {"time": ["2025-06-01T00:00", "2025-06-01T01:00"],
                        "temperature_2m": [1.0]}}), "ragged"),
    (fx.row("r9", "MetOffice", "hourly",
            {"features": [{"properties": {"timeSeries": [{"time": ""}]}}]}), "bad_time"),
    (fx.row("r10", "AccuWeather", "hourly", [{"DateTime": "2025-02-30T01:00:00+00:00"}]),
     "bad_time"),
    (fx.row("r11", "DEFRA", "gauge", {"items": [{"value": 1}, {"value": None}]}), "bad_value"),
    (fx.row("r12", "SEPA", "gauge", [{"Value": "1"}, {"Value": "---"}]), "bad_value"),
    (fx.row("r13", "SEPA", "gauge", [{"Value": ""}]), "bad_value"),
])
def test_reject_reasons(spark, row, reason):
    out = payloads.quarantine_payloads(fx.frame(spark, [row])).collect()
    assert [r["reason"] for r in out] == [reason]


@pytest.mark.parametrize("row", [
    fx.row("ok1", "AccuWeather", "hourly", fx.ACCU_HOURLY),
    fx.row("ok2", "OpenMeteo-ECMWF", "daily", fx.OM_DAILY),
    fx.row("ok3", "SEPA", "gauge", fx.SEPA),
    fx.row("ok5", "DEFRA", "gauge", '{"items": [], "items": [{"value": 1}]}'),
    fx.row("ok4", "MetOffice", "daily", {"features": [{"properties": {"timeSeries": [
        {"time": "2025-06-01", "extra": {"nested": [1, 2]}}]}}]}),
])
def test_good_payloads_are_accepted(spark, row):
    assert payloads.quarantine_payloads(fx.frame(spark, [row])).count() == 0


def test_clock_change_audit_flags_mixed_offsets(spark):
    body = [{"DateTime": "2025-10-26T01:00:00+01:00"}, {"DateTime": "2025-10-26T01:00:00+00:00"},
            {"DateTime": "2025-10-26T02:00:00+00:00"}]
    raw = fx.frame(spark, [fx.row("cc", "AccuWeather", "hourly", body),
                           fx.row("ok", "AccuWeather", "hourly", fx.ACCU_HOURLY)])
    got = audits.clock_change_audit(raw).collect()
    assert [(r["request_id"], r["offsets"], r["repeated"]) for r in got] == [
        ("cc", ["+01:00", "+00:00"], 1)]
