"""Plan shape: each payload body is parsed once, and scans read only what they need."""

import os

import pytest
from pyspark.sql import functions as F

from isobar import jobs
from isobar.operators.observations import city_observations
from isobar.operators.payloads import quarantine_payloads
from isobar.sources.tables import read_payloads
from tests.conftest import data_dir

PAYLOAD_JOBS = [
    "accuweather_hourly", "openmeteo_daily", "metoffice_hourly",
    "latest_observation", "gauge_readings", "station_rain_stats", "city_rain_stats",
    "forecast_horizon_audit", "clock_change_audit", "fetch_health", "station_availability",
    "gauge_staleness", "hourly_forecast_rows", "daily_forecast_rows",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().lower()


@pytest.mark.parametrize("name", PAYLOAD_JOBS)
def test_body_parsed_once_per_scan(spark, name):
    _assert_one_parse(getattr(jobs, name)(spark, os.path.join(data_dir(), "sf0.001")))


def test_quarantine_parses_each_body_once(spark):
    _assert_one_parse(quarantine_payloads(read_payloads(spark, os.path.join(data_dir(), "sf0.001"))))


def _assert_one_parse(df):
    plan = _plan(df)
    scans = plan.count("filescan parquet")
    assert scans >= 1 and plan.count("parsejson") == scans


def test_city_observations_filters_reach_the_scan(spark):
    df = city_observations(read_payloads(spark, os.path.join(data_dir(), "sf0.001")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(kind,observation)" in plan and "EqualTo(kind,gauge)" in plan
    assert "landed_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_payload_scan_is_dealt_out_only_on_request(spark):
    base = os.path.join(data_dir(), "sf0.001")
    assert "Exchange" not in read_payloads(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert read_payloads(spark, base, partitions=5).rdd.getNumPartitions() == 5


def test_request_id_dedupe_shuffles_by_request_id_once(spark):
    raw = read_payloads(spark, os.path.join(data_dir(), "sf0.001"))
    plan = _plan(raw.dropDuplicates(["request_id"]))
    assert plan.count("exchange hashpartitioning") == 1


def test_city_observations_combine_copies_before_any_key_shuffle(spark):
    df = city_observations(read_payloads(spark, os.path.join(data_dir(), "sf0.001")))
    plan = _plan(df)
    # Every shuffle is requested by an aggregation or the join, whose partial
    # (map-side) steps run first; none is a bare repartition on a key.
    assert "repartition_by_col" not in plan
    assert plan.count("partial_first") >= 2


@pytest.mark.parametrize("name, unused", [
    ("wind_verification", ["temperature", "rainvolume", "rainprobability"]),
    ("persistence_skill", ["windspeed", "winddirection", "rainvolume"]),
    ("daily_rain_brier", ["mintemperature", "maxtemperature", "windspeed"]),
])
def test_verification_scans_read_only_what_they_use(spark, name, unused):
    df = getattr(jobs, name)(spark, os.path.join(data_dir(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString().lower()
    forecast_scans = [line for line in plan.split("\n")
                      if "filescan parquet" in line and "forecasttaken" in line]
    assert forecast_scans
    for line in forecast_scans:
        schema = line.split("readschema:")[1]
        assert not any(f"{col}:" in schema for col in unused), schema
