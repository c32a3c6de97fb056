"""Jobs over a folder of tables: each takes ``(spark, base_dir)``.

``base_dir`` holds the landing table ``raw_payloads``, the catalogue
``city_sites`` and the stored tables ``hourly_forecast``,
``daily_forecast`` and ``observations`` as ``<name>.parquet``.  Jobs that
depend on the cycle time take ``as_of`` (a zone-less wall clock).
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import ingest
from isobar.operators import (audits, board, climate, forecasts, gauges, maintenance, observations, payloads,
                              rain, store, verification, vintages)
from isobar.plans import cycles, requests
from isobar.plans.hourly_run import adopt_tables, conform, run_maintenance
from isobar.session import scratch_path
from isobar.sources import catalog
from isobar.sources.store import PART, TableStore
from isobar.sources.tables import read_payloads, read_table

# Cycle time the reports are evaluated at unless a run passes its own: the
# 01:01 cycle that closes the landed span.
DEFAULT_AS_OF = datetime(2025, 10, 27, 1, 1)
# The board is published after the last run of the stored history.
BOARD_AS_OF = datetime(2025, 10, 25, 2, 1)
# A maintenance replay covers the six days and one hour before its last cycle.
REPLAY_SPAN = timedelta(days=6, hours=1)


def _raw(spark, base):
    return read_payloads(spark, base)


def _sites(spark, base):
    return read_table(spark, base, "city_sites")


def _hourly(spark, base):
    return read_table(spark, base, "hourly_forecast")


def _daily(spark, base):
    return read_table(spark, base, "daily_forecast")


def _obs(spark, base):
    return read_table(spark, base, "observations")


def _new_store(spark, name):
    return TableStore(spark, scratch_path(spark, name))


def _rewritten(spark, table, rows, partition_by):
    """Write ``rows`` as the new version of a stored table; the stored rows.

    Columns keep their types, and each partition date is gathered before it is
    written, so a date makes few files.
    """
    stored = _new_store(spark, table)
    stored.rewrite(table, rows.withColumn(PART, F.to_date(partition_by)).hint("rebalance", PART))
    return stored.read(table).drop(PART)


def _archive(spark, base):
    return read_table(spark, base, "gauge_archive")


# Catalogue and request plans.

def location_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.location_catalog(_sites(spark, base_dir))


def station_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.station_catalog(_sites(spark, base_dir))


def forecast_request_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.forecast_request_plan(_sites(spark, base_dir))


def observation_request_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.observation_request_plan(_sites(spark, base_dir))


# Payload normalisation.

def quarantine_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every rejected payload to a reject table; the stored rejects."""
    stored = _new_store(spark, "rejects")
    ingest.write_rejects(stored, _raw(spark, base_dir))
    return stored.read("rejects").drop(PART)


def accuweather_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasts.accuweather_hourly(_raw(spark, base_dir))


def accuweather_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasts.accuweather_daily(_raw(spark, base_dir))


def openmeteo_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasts.openmeteo_hourly(_raw(spark, base_dir))


def openmeteo_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasts.openmeteo_daily(_raw(spark, base_dir))


def metoffice_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasts.metoffice_hourly(_raw(spark, base_dir))


def metoffice_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasts.metoffice_daily(_raw(spark, base_dir))


def latest_observation(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations.latest_observation(_raw(spark, base_dir))


def gauge_defra(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations.gauge_defra(_raw(spark, base_dir))


def gauge_nrw(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations.gauge_nrw(_raw(spark, base_dir))


def gauge_sepa(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations.gauge_sepa(_raw(spark, base_dir))


def gauge_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations.gauge_readings(_raw(spark, base_dir))


def last_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations.last_readings(_raw(spark, base_dir))


def station_rain_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations.station_rain_stats(_raw(spark, base_dir))


def city_rain_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations.city_rain_stats(_raw(spark, base_dir))


def city_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest every observation with its run's gauge rainfall; the stored rows."""
    stored = _new_store(spark, "observations")
    ingest.ingest_observations(stored, _raw(spark, base_dir))
    return stored.read("observations").select(
        "city", "run_ts", "Date", "Time", "Temperature", "WindSpeed", "WindDirection",
        "MaxRainfall", "MinRainfall", "AvgRainfall")


def gauge_history_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the archived gauge responses into a stored history; the history."""
    stored = _new_store(spark, "gauge-history")
    ingest.ingest_gauge_history(stored, _archive(spark, base_dir))
    return stored.read("gauge_history").drop(PART)


def observation_history_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the hours that the stored observations lack and landed payloads carry; the appended rows."""
    stored = _new_store(spark, "observation-history")
    stored.rewrite("observations", conform("observations", _obs(spark, base_dir)))
    ingest.ingest_observation_history(stored, _raw(spark, base_dir))
    # Rows from the given table have no request.
    return stored.read("observations").where(F.col("request_id").isNotNull()).select(
        *observations.HOUR, "Temperature", "WindSpeed", "WindDirection", "run_ts")


def hourly_forecast_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed hourly rows of every accepted hourly payload, all four models."""
    return forecasts.hourly_rows(_raw(spark, base_dir))


def daily_forecast_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed daily rows of every accepted daily payload, all four models."""
    return forecasts.daily_rows(_raw(spark, base_dir))


# Landing audits.

def forecast_horizon_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.forecast_horizon_audit(_raw(spark, base_dir))


def clock_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.clock_change_audit(_raw(spark, base_dir))


def fetch_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.fetch_health(_raw(spark, base_dir))


def duplicate_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.duplicate_landings(_raw(spark, base_dir))


def station_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.station_availability(_raw(spark, base_dir))


def forecast_run_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every planned forecast of every hourly run, from request to stored rows."""
    return audits.forecast_run_audit(_sites(spark, base_dir), _raw(spark, base_dir),
                                     _hourly(spark, base_dir), _daily(spark, base_dir))


def catalogue_station_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.catalogue_station_audit(catalog.station_catalog(_sites(spark, base_dir)),
                                          _raw(spark, base_dir))


def gauge_staleness(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.gauge_staleness(_raw(spark, base_dir))


def approx_reporting_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.approx_reporting_stations(observations.station_rain_stats(_raw(spark, base_dir)))


# Retention and back-fill.

def retain_observations(spark: SparkSession, base_dir: str,
                        as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    rows = maintenance.retain_observations(_obs(spark, base_dir), as_of)
    return _rewritten(spark, "observations", rows, "Date")


def retain_hourly(spark: SparkSession, base_dir: str,
                  as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    rows = maintenance.retain_hourly(_hourly(spark, base_dir), as_of)
    return _rewritten(spark, "hourly_forecast", rows, "ForecastTaken")


def retain_daily(spark: SparkSession, base_dir: str,
                 as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    rows = maintenance.retain_daily(_daily(spark, base_dir), as_of)
    return _rewritten(spark, "daily_forecast", rows, "ForecastTaken")


def yesterday_rain_total(spark: SparkSession, base_dir: str,
                         as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return maintenance.yesterday_rain_total(_hourly(spark, base_dir), as_of)


def rain_backfill(spark: SparkSession, base_dir: str,
                  as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    rows = maintenance.rain_backfill(_daily(spark, base_dir), _hourly(spark, base_dir), as_of)
    return _rewritten(spark, "daily_forecast", rows, "ForecastTaken")


def rain_backfill_by_city(spark: SparkSession, base_dir: str,
                          as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    rows = maintenance.rain_backfill_by_city(_daily(spark, base_dir), _hourly(spark, base_dir),
                                             as_of)
    return _rewritten(spark, "daily_forecast", rows, "ForecastTaken")


def maintenance_replay(spark: SparkSession, base_dir: str,
                       as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    rows = maintenance.maintenance_replay(_hourly(spark, base_dir), _daily(spark, base_dir),
                                          as_of - REPLAY_SPAN, as_of)
    return _rewritten(spark, "daily_forecast", rows, "ForecastTaken")


def _adopted(spark, base_dir, name):
    """A new store that starts from the stored tables."""
    stored = _new_store(spark, name)
    adopt_tables(stored, _hourly(spark, base_dir), _daily(spark, base_dir), _obs(spark, base_dir))
    return stored


def maintenance_replay_stepwise(spark: SparkSession, base_dir: str,
                                as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every hourly maintenance cycle of a past week, each from the tables the last one stored."""
    return cycles.replay_maintenance(_adopted(spark, base_dir, "replay"), cycles.local_hours(as_of - REPLAY_SPAN, as_of))


def outage_catch_up(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed run in order through appending and maintenance; what each run stored."""
    return cycles.catch_up(_adopted(spark, base_dir, "catch-up"), _raw(spark, base_dir))


# Store upkeep.

def dedupe_hourly_store(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = store.dedupe_store(_hourly(spark, base_dir))
    return _rewritten(spark, "hourly_forecast", rows, "ForecastTaken")


def dedupe_daily_store(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = store.dedupe_store(_daily(spark, base_dir))
    return _rewritten(spark, "daily_forecast", rows, "ForecastTaken")


def dedupe_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = store.dedupe_store(_obs(spark, base_dir))
    return _rewritten(spark, "observations", rows, "Date")


def _merged(spark, table, rows, new, key):
    """Store ``rows`` with ``new`` merged into them, in the shape that the next merge reads."""
    stored = _new_store(spark, table)
    stored.rewrite(table, store.replace_by_key(conform(table, rows), new, key).hint("rebalance", PART))
    return stored.read(table)


def upsert_hourly_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge landed hourly rows into the stored ones by natural key; every row and its origin."""
    rows = forecasts.hourly_rows(_raw(spark, base_dir), keep_run_ts=True)
    new = ingest.forecast_store_rows(store.newest_landed(rows, store.HOURLY_KEY, store.NEWEST_RECORD), "hourly")
    merged = _merged(spark, "hourly_forecast", _hourly(spark, base_dir), new, store.HOURLY_KEY)
    return store.merge_report(merged, F.concat_ws(":", "request_id", "pos"))


def upsert_daily_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge landed daily rows into the stored ones by natural key; every row and its origin."""
    rows = forecasts.daily_rows(_raw(spark, base_dir), keep_run_ts=True)
    new = ingest.forecast_store_rows(store.newest_landed(rows, store.DAILY_KEY, store.NEWEST_RECORD), "daily")
    merged = _merged(spark, "daily_forecast", _daily(spark, base_dir), new, store.DAILY_KEY)
    return store.merge_report(merged, F.concat_ws(":", "request_id", "pos"))


def upsert_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge landed city observations into the stored ones by city and time; every row and its origin."""
    rows = observations.city_observations_with_ids(_raw(spark, base_dir))
    new = ingest.observation_store_rows(store.newest_landed(rows, store.OBSERVATION_KEY, ["run_ts"]))
    merged = _merged(spark, "observations", _obs(spark, base_dir), new, store.OBSERVATION_KEY)
    run = F.date_format("run_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return store.merge_report(merged, F.concat_ws("|", "city", run))


# Reports over the stored tables.

def freshness_report(spark: SparkSession, base_dir: str,
                     as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return climate.freshness_report(_sites(spark, base_dir), _hourly(spark, base_dir),
                                    _obs(spark, base_dir), as_of)


def observed_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return climate.observed_daily_summary(_obs(spark, base_dir))


def rolling_rain_24h(spark: SparkSession, base_dir: str) -> DataFrame:
    return climate.rolling_rain_24h(_obs(spark, base_dir))


def observation_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return climate.observation_gaps(_obs(spark, base_dir))


def city_rain_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return climate.city_rain_ranking(_obs(spark, base_dir))


def latest_hourly_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    return vintages.latest_hourly_vintage(_hourly(spark, base_dir))


def latest_daily_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    return vintages.latest_daily_vintage(_daily(spark, base_dir))


def forecast_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return vintages.forecast_revisions(_hourly(spark, base_dir))


def model_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return vintages.model_spread(vintages.latest_hourly_vintage(_hourly(spark, base_dir)))


def hourly_daily_rain_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return vintages.hourly_daily_rain_consistency(_hourly(spark, base_dir), _daily(spark, base_dir))


def approx_rain_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return vintages.approx_rain_quantiles(_hourly(spark, base_dir))


def hourly_temperature_verification(spark: SparkSession, base_dir: str) -> DataFrame:
    return verification.hourly_temperature_verification(_hourly(spark, base_dir),
                                                        _obs(spark, base_dir))


def persistence_skill(spark: SparkSession, base_dir: str) -> DataFrame:
    return verification.persistence_skill(_hourly(spark, base_dir), _obs(spark, base_dir))


def aligned_temperature_verification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly temperature scores with forecasts and observations on one clock."""
    return verification.hourly_temperature_verification(
        verification.in_utc(_hourly(spark, base_dir)), _obs(spark, base_dir))


def daily_temperature_verification(spark: SparkSession, base_dir: str) -> DataFrame:
    return verification.daily_temperature_verification(_daily(spark, base_dir),
                                                       _obs(spark, base_dir))


def model_ranking_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return verification.model_ranking_by_city(_hourly(spark, base_dir), _obs(spark, base_dir))


def approx_error_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return verification.approx_error_quantiles(_hourly(spark, base_dir), _obs(spark, base_dir))


def temperature_bias_correction(spark: SparkSession, base_dir: str) -> DataFrame:
    return verification.temperature_bias_correction(_hourly(spark, base_dir),
                                                    _obs(spark, base_dir))


def model_blend_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return verification.model_blend_weights(_hourly(spark, base_dir), _obs(spark, base_dir))


def wind_verification(spark: SparkSession, base_dir: str) -> DataFrame:
    return verification.wind_verification(_hourly(spark, base_dir), _obs(spark, base_dir))


def daily_rain_brier(spark: SparkSession, base_dir: str) -> DataFrame:
    return verification.daily_rain_brier(_daily(spark, base_dir), _obs(spark, base_dir))


def daily_rain_volume_verification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rain volumes against the days that the gauges of the archive measured."""
    return verification.daily_rain_volume_verification(_daily(spark, base_dir),
                                                       gauge_history_ingest(spark, base_dir))


def rain_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rain events of every city that the gauges of the archive measured."""
    return rain.rain_events(gauge_history_ingest(spark, base_dir))


def rain_event_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long before each measured rain event every model forecast it and kept to it."""
    return rain.rain_event_warnings(rain_events(spark, base_dir), verification.in_utc(_hourly(spark, base_dir)))


def gauge_neighbour_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gauge's daily totals against those of the other gauges of its city."""
    return gauges.neighbour_check(gauge_history_ingest(spark, base_dir))


def model_head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every two models compared on the forecasts that both issued together for the same hour."""
    return verification.model_head_to_head(verification.in_utc(_hourly(spark, base_dir)), _obs(spark, base_dir))


def rain_probability_correction(spark: SparkSession, base_dir: str) -> DataFrame:
    return verification.rain_probability_correction(_hourly(spark, base_dir), _obs(spark, base_dir))


def city_forecast_board(spark: SparkSession, base_dir: str, as_of: datetime = BOARD_AS_OF,
                        zone: str = "Europe/London") -> DataFrame:
    """Publish the outlook for the next 48 hours as a table that replaces the one before it.

    ``as_of`` is a local time.  Readers see the old board until the new one is complete.
    """
    utc = as_of.replace(tzinfo=ZoneInfo(zone)).astimezone(timezone.utc).replace(tzinfo=None)
    rows = board.forecast_board(_hourly(spark, base_dir), as_of, utc)
    return _rewritten(spark, "forecast_board", rows, "valid_at")


def rain_contingency(spark: SparkSession, base_dir: str) -> DataFrame:
    return verification.rain_contingency(_hourly(spark, base_dir), _obs(spark, base_dir))


def rain_brier_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return verification.rain_brier_score(_hourly(spark, base_dir), _obs(spark, base_dir))


def rain_probability_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    return verification.rain_probability_calibration(_hourly(spark, base_dir),
                                                     _obs(spark, base_dir))


# Jobs that write a table store below the session's checkpoint folder.

def hourly_forecast_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest every hourly payload into a fresh store; the stored rows."""
    stored = _new_store(spark, "hourly-ingest")
    ingest.ingest_forecasts(stored, _raw(spark, base_dir), "hourly")
    return ingest.stored_forecasts(stored, "hourly")


def daily_forecast_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest every daily payload into a fresh store; the stored rows."""
    stored = _new_store(spark, "daily-ingest")
    ingest.ingest_forecasts(stored, _raw(spark, base_dir), "daily")
    return ingest.stored_forecasts(stored, "daily")


def maintenance_cycle(spark: SparkSession, base_dir: str,
                      as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Adopt the stored tables into a store, run one cycle, return the daily table."""
    stored = _adopted(spark, base_dir, "maintenance")
    run_maintenance(stored, as_of)
    return stored.read("daily_forecast").drop("part", "request_id", "pos")
