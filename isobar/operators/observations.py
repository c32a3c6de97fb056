"""Observations and rain gauges: latest conditions and rainfall per city.

Gauge payloads reduce to per-station statistics over their last four
readings (by array position), then to city statistics: the maximum of
maxima, minimum of minima and the unweighted mean of station means.  The
latest observation of each run is joined with them on (city, run_ts).

Copies of a request are removed first, by an aggregation on request id that
combines them map-side, so even a request that landed a great many times
never reaches one task whole.  The city aggregation then partitions the
narrow rows on (city, run_ts), and the join with the observations reuses
that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions import date_of, is_iso_datetime, jnum, jstr, time_of, wall_clock
from isobar.operators.payloads import GAUGE_NETWORKS, assess, last_n, size_of

GAUGE_COLUMNS = ["request_id", "city", "station", "network", "run_ts", "values", "n"]
# Reasons raised only after the container was found: such payloads still
# have readings to extract.
READINGS_PRESENT = ["empty", "bad_value"]


def _gauges(raw: DataFrame, networks) -> DataFrame:
    landed = raw.where((F.col("kind") == "gauge") & F.col("source").isin(*networks))
    return assess(landed)


def gauge_readings(raw: DataFrame, networks=None) -> DataFrame:
    """One row of reading values per gauge payload whose container was found."""
    networks = list(networks or GAUGE_NETWORKS)
    rows = _gauges(raw, networks).select(
        "request_id", "city", "station", F.col("source").alias("network"), "run_ts",
        "values", size_of(F.col("values")).cast("int").alias("n"), "reason")
    once = rows.dropDuplicates(["request_id"])
    found = F.col("reason").isNull() | F.col("reason").isin(*READINGS_PRESENT)
    return once.where(found).select(*GAUGE_COLUMNS)


def _single_network(raw: DataFrame, network: str) -> DataFrame:
    return gauge_readings(raw, [network]).drop("network")


def gauge_defra(raw: DataFrame) -> DataFrame:
    return _single_network(raw, "DEFRA")


def gauge_nrw(raw: DataFrame) -> DataFrame:
    return _single_network(raw, "NRW")


def gauge_sepa(raw: DataFrame) -> DataFrame:
    return _single_network(raw, "SEPA")


def last_readings(raw: DataFrame) -> DataFrame:
    """Each payload's last four readings by position (all, if fewer)."""
    g = gauge_readings(raw).where(F.col("n") >= 1)
    return g.select("request_id", "city", "station", "network", "run_ts",
                    last_n(F.col("values")).alias("last_values"),
                    F.least(F.col("n"), F.lit(4)).cast("int").alias("n_last"))


def _mean(values):
    """Arithmetic mean of a non-empty array, summed in array order."""
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v) / F.size(values)


def _stats(last):
    return [F.size(last).cast("int").alias("readings_used"),
            F.array_max(last).alias("max_rain"),
            F.array_min(last).alias("min_rain"),
            _mean(last).alias("mean_rain")]


def station_rain_stats(raw: DataFrame) -> DataFrame:
    """Max, min and mean of the last four readings of each usable payload."""
    usable = _gauges(raw, GAUGE_NETWORKS).select(
        "request_id", "city", "station", F.col("source").alias("network"), "run_ts",
        "reason", last_n(F.col("values")).alias("last"))
    once = usable.dropDuplicates(["request_id"]).where(F.col("reason").isNull())
    return once.select("request_id", "city", "station", "network", "run_ts", *_stats(F.col("last")))


def _station_rows_by_run(raw: DataFrame) -> DataFrame:
    """Every gauge request (any status) once, with its statistics when usable."""
    g = _gauges(raw, GAUGE_NETWORKS)
    last = last_n(F.col("values"))
    ok = F.col("reason").isNull()
    narrow = g.select("city", "run_ts", "request_id",
                      F.when(ok, F.array_max(last)).alias("max_rain"),
                      F.when(ok, F.array_min(last)).alias("min_rain"),
                      F.when(ok, _mean(last)).alias("mean_rain"))
    return narrow.dropDuplicates(["request_id"])


def station_run_stats(raw: DataFrame) -> DataFrame:
    """Every gauge request once, with max, min and mean when it is usable."""
    return _station_rows_by_run(raw)


def city_rain_stats(raw: DataFrame) -> DataFrame:
    """Per (city, run) with a gauge request: stations asked, used, and rainfall."""
    return rain_by_run(_station_rows_by_run(raw))


def rain_by_run(stations: DataFrame) -> DataFrame:
    """City rainfall from one row per gauge request (see :func:`station_run_stats`)."""
    return stations.groupBy("city", "run_ts").agg(
        F.count("*").cast("int").alias("stations_requested"),
        F.count("mean_rain").cast("int").alias("stations_used"),
        F.max("max_rain").alias("MaxRainfall"),
        F.min("min_rain").alias("MinRainfall"),
        F.avg("mean_rain").alias("AvgRainfall"))


OBSERVATION_COLUMNS = ["request_id", "city", "run_ts", "Date", "Time", "Temperature",
                       "WindSpeed", "WindDirection"]


def _observation_rows(raw: DataFrame) -> DataFrame:
    obs = assess(raw.where(F.col("kind") == "observation"))
    last = F.try_element_at(F.col("records"), F.lit(-1))
    at = wall_clock(jstr(last, "$.datetime"))
    return obs.select("request_id", "city", "run_ts", "reason",
                      date_of(at).alias("Date"), time_of(at).alias("Time"),
                      jnum(last, "$.temperature").alias("Temperature"),
                      jnum(last, "$.wind_speed").alias("WindSpeed"),
                      jstr(last, "$.wind_direction").alias("WindDirection"))


def latest_observation(raw: DataFrame) -> DataFrame:
    """The last record (by position) of each accepted observation payload."""
    rows = _observation_rows(raw).dropDuplicates(["request_id"])
    return rows.where(F.col("reason").isNull()).select(*OBSERVATION_COLUMNS)


CITY_OBSERVATION_COLUMNS = ["city", "run_ts", "Date", "Time", "Temperature", "WindSpeed",
                            "WindDirection", "MaxRainfall", "MinRainfall", "AvgRainfall"]


def city_observations_with_ids(raw: DataFrame) -> DataFrame:
    """:func:`city_observations` plus the observation's request id."""
    obs = _observation_rows(raw).dropDuplicates(["request_id"]).where(F.col("reason").isNull())
    rain = city_rain_stats(raw).select("city", "run_ts", "MaxRainfall", "MinRainfall",
                                       "AvgRainfall")
    return obs.join(rain, ["city", "run_ts"], "left") \
        .select("request_id", *CITY_OBSERVATION_COLUMNS)


def join_rainfall(latest: DataFrame, stations: DataFrame) -> DataFrame:
    """Latest observations (one per request) with rainfall from station rows."""
    rain = rain_by_run(stations).select("city", "run_ts", "MaxRainfall", "MinRainfall",
                                        "AvgRainfall")
    return latest.join(rain, ["city", "run_ts"], "left").select("request_id", *CITY_OBSERVATION_COLUMNS)


def city_observations(raw: DataFrame) -> DataFrame:
    """The latest observation of every city and run with the run's rainfall.

    A rejected observation gives no row even with good gauges; no usable
    gauge gives NULL rainfall.
    """
    return city_observations_with_ids(raw).select(*CITY_OBSERVATION_COLUMNS)


HOUR = ["city", "Date", "Time"]


def missing_hours(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Earlier records of accepted observation payloads for hours that ``stored`` has no row of.

    A payload carries up to a day of records, of which the hourly run keeps the last.  Of several records
    for one hour the latest run's counts, then the largest request id's, then the last in the
    array.  Records without a readable time are left out; stored rows without one cover no hour.
    """
    records = assess(raw.where(F.col("kind") == "observation"))
    typed = F.transform("records", lambda r: F.struct(
        F.when(is_iso_datetime(jstr(r, "$.datetime")), wall_clock(jstr(r, "$.datetime"))).alias("at"),
        jnum(r, "$.temperature").alias("Temperature"), jnum(r, "$.wind_speed").alias("WindSpeed"),
        jstr(r, "$.wind_direction").alias("WindDirection")))
    rows = records.select("request_id", "city", "run_ts", F.posexplode(F.when(F.col("reason").isNull(), typed)).alias("pos", "r"))
    timed = rows.where(F.col("r.at").isNotNull()).select(
        "city", date_of("r.at").alias("Date"), time_of("r.at").alias("Time"), "run_ts", "request_id", "pos", "r")
    measures = ["Temperature", "WindSpeed", "WindDirection"]
    newest = timed.groupBy(*HOUR).agg(F.max(F.struct(
        "run_ts", "request_id", "pos", *[F.col(f"r.{m}") for m in measures])).alias("w"))
    return newest.join(stored.select(*HOUR), HOUR, "left_anti").select(*HOUR, "w.*")
