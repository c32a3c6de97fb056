"""Exactly-once ingest, streaming equals batch, and fetch retries."""

import os
from datetime import date, datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar import ingest
from isobar.functions import micros_between
from isobar.operators import audits, forecasts, observations, payloads
from isobar.plans.requests import forecast_request_plan, observation_request_plan
from isobar.sources.fetch import fetch_payloads
from isobar.sources.store import TableStore
from isobar.sources.tables import read_table
from isobar.streaming import ingest as streams
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir


def _raw(spark):
    return read_table(spark, os.path.join(data_dir(), "sf0.001"), "raw_payloads")


def test_ingest_replay_adds_nothing(spark, scratch):
    store = TableStore(spark, scratch + "/store")
    raw = _raw(spark)
    ingest.ingest_forecasts(store, raw, "hourly")
    first = ingest.stored_forecasts(store, "hourly").count()
    ingest.ingest_forecasts(store, raw.unionByName(raw), "hourly")
    stored = store.read("hourly_forecast")
    assert stored.count() == first == forecasts.hourly_rows(raw).count()
    assert stored.select("id").distinct().count() == first
    assert_same_rows(rows_of_spark(ingest.stored_forecasts(store, "hourly")),
                     rows_of_spark(forecasts.hourly_rows(raw)))
    rejects = store.read("rejects")
    assert rejects.count() == payloads.quarantine_payloads(raw.where("kind = 'hourly'")).count()


def _land(raw, landing, n):
    epoch = micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), F.col("landed_at"))
    cuts = raw.select(epoch.alias("t")).approxQuantile("t", [i / n for i in range(1, n)], 0.001)
    wave = F.lit(0)
    for c in cuts:
        wave = wave + F.when(epoch > F.lit(c), 1).otherwise(0)
    tagged = raw.withColumn("_w", wave)
    return [lambda i=i: tagged.where(F.col("_w") == i).drop("_w").coalesce(1)
            .write.parquet(f"{landing}/w{i:03d}") for i in range(n)]


def _run_twice(spark, start, scratch, **kw):
    raw = _raw(spark)
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    waves = _land(raw, landing, 3)
    waves[0]()
    start(spark, f"{landing}/*", f"{root}/store", f"{root}/ckpt", max_files_per_trigger=1,
          **kw).awaitTermination()
    waves[1]()
    waves[2]()
    # A second landing of the first wave must change nothing.
    raw.limit(50).coalesce(1).write.parquet(f"{landing}/w999")
    start(spark, f"{landing}/*", f"{root}/store", f"{root}/ckpt", max_files_per_trigger=1,
          **kw).awaitTermination()
    return raw, TableStore(spark, f"{root}/store")


def test_stream_hourly_equals_batch(spark, scratch):
    raw, store = _run_twice(spark, streams.start_forecast_ingest, scratch, kind="hourly")
    assert_same_rows(rows_of_spark(ingest.stored_forecasts(store, "hourly")),
                     rows_of_spark(forecasts.hourly_rows(raw)))


def test_stream_observations_equal_batch(spark, scratch):
    raw, store = _run_twice(spark, streams.start_observation_ingest, scratch)
    assert_same_rows(rows_of_spark(streams.city_observation_table(store)),
                     rows_of_spark(observations.city_observations(raw)))


def test_later_corrections_win_whatever_store_they_come_from(spark, scratch):
    def land(store, value, day=1, city="a"):
        rows = spark.createDataFrame([(city, value, date(2025, 6, day) if day else None)],
                                     "city string, rain double, part date")
        store.merge("rain", rows, ["city"])

    def stored(store):
        return sorted((str(r["part"]), r["city"], r["rain"]) for r in store.read("rain").collect())

    first = TableStore(spark, scratch + "/store")
    first.declare("rain", T.StructType.fromDDL("city string, rain double"))
    land(first, 9.0)
    land(first, 8.0)
    land(first, 3.0, city="b")
    again = TableStore(spark, scratch + "/store")
    land(again, 1.0)
    land(again, 5.0, day=2)
    land(again, 6.0, day=None)
    land(again, 7.0, day=None)
    expected = [("2025-06-01", "a", 1.0), ("2025-06-01", "b", 3.0), ("2025-06-02", "a", 5.0), ("None", "a", 7.0)]
    assert stored(again) == expected
    again.compact("rain")
    assert stored(first) == expected


def test_late_gauge_corrects_the_stored_observation(spark, scratch):
    raw = _raw(spark)
    store = TableStore(spark, scratch + "/store")
    streams.declare_observation_tables(store)
    streams.observation_batch(store)(raw.where("kind = 'observation'"), 0)
    early = store.read("observations")
    assert early.where("AvgRainfall is not null").isEmpty()
    # A new checkpoint numbers its batches from 0 again.
    streams.observation_batch(store)(raw.where("kind = 'gauge'"), 0)
    assert_same_rows(rows_of_spark(streams.city_observation_table(store)),
                     rows_of_spark(observations.city_observations(raw)))
    assert store.read("observations").select("id").distinct().count() == early.count()


def test_stream_fetch_health_equals_batch(spark, scratch):
    raw, store = _run_twice(spark, streams.start_fetch_health, scratch)
    assert_same_rows(rows_of_spark(streams.fetch_health_table(store)),
                     rows_of_spark(audits.fetch_health(raw)))


def test_stream_quarantine_equals_batch(spark, scratch):
    raw, store = _run_twice(spark, streams.start_quarantine, scratch)
    assert_same_rows(rows_of_spark(store.read("rejects").drop("part")),
                     rows_of_spark(payloads.quarantine_payloads(raw)))


def _flaky_transport():
    # Made up for the test: the first four calls to each forecast fail.
    calls = {}

    def call(request):
        key = (request["city"], request["source"], request["kind"])
        calls[key] = calls.get(key, 0) + 1
        if request["source"] == "AccuWeather":
            return 503, '{"message": "busy"}'
        if request["source"] == "MetOffice" and calls[key] <= 4:
            raise ConnectionError("reset")
        return 200, "[]"
    return call


def test_fetch_retries_and_lands_every_request(spark):
    sites = spark.createDataFrame(
        [("Alpha", "51.5", "-0.1", "100", "England", ["007", "007_"], "aaaaaa")],
        "city string, latitude string, longitude string, locationkey string, country string, "
        "rainfall_stations array<string>, geohash string")
    plan = forecast_request_plan(sites).select(
        "city", "source", "kind", F.lit(None).cast("string").alias("station"), "path", "params",
        "auth").unionByName(observation_request_plan(sites).drop("pos"))
    landed = fetch_payloads(plan, datetime(2025, 6, 1, 13, 1), transport_factory=_flaky_transport,
                            credentials=lambda auth, source: {}, partitions=1, delay_s=0.0,
                            sleep=lambda s: None).collect()
    assert len(landed) == 8 + 1 + 2
    by = {(r["source"], r["kind"]): r for r in landed if r["kind"] != "gauge"}
    assert by[("MetOffice", "hourly")]["status"] == 200 and by[("MetOffice", "hourly")]["attempts"] == 5
    assert by[("AccuWeather", "daily")]["status"] == 503 and by[("AccuWeather", "daily")]["attempts"] == 5
    assert by[("MetOffice", "observation")]["attempts"] == 1
    assert by[("MetOffice", "observation")]["status"] is None
    assert len({r["request_id"] for r in landed}) == len(landed)
