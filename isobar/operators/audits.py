"""Audits of the landing table: fetch health, replays, horizons, clocks, gauges.

All of them aggregate per-request facts computed map-side (status, reject
reason, record counts), de-duplicate by request id on narrow rows, then
aggregate with partial (map-side) combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions import hour_floor, minutes_between, offset_text, wall_clock, jstr
from isobar.operators.forecasts import FORECAST_SOURCES
from isobar.operators.payloads import GAUGE_NETWORKS, OPENMETEO_SOURCES, TIME_FIELDS, assess

# Record counts each forecast request asks for, by (source, kind).  Met Office
# requests name no horizon.
EXPECTED_RECORDS = {
    ("AccuWeather", "hourly"): 12, ("AccuWeather", "daily"): 5,
    ("OpenMeteo-ECMWF", "hourly"): 48, ("OpenMeteo-ECMWF", "daily"): 14,
    ("OpenMeteo-GFSHRRR", "hourly"): 48, ("OpenMeteo-GFSHRRR", "daily"): 14,
}

# Reading-time fields of the gauge networks.  SEPA writes day/month/year.
GAUGE_TIME_FIELDS = {"DEFRA": "$.dateTime", "NRW": "$.time", "SEPA": "$.Timestamp"}
SEPA_TIMESTAMP = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2}:\d{2})$"


def fetch_health(raw: DataFrame) -> DataFrame:
    """Per (source, kind, run day): requests, outcomes, retries and acceptance."""
    facts = assess(raw).select(
        "request_id", "source", "kind", F.to_date("run_ts").alias("run_date"),
        "status", "attempts", F.col("reason").isNull().alias("accepted"))
    once = facts.dropDuplicates(["request_id"])
    return fetch_health_from_facts(once)


def fetch_health_from_facts(once: DataFrame) -> DataFrame:
    """The report over one row per request id (see :func:`fetch_health`)."""
    status = F.col("status")
    count_if = lambda cond: F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    return once.groupBy("source", "kind", "run_date").agg(
        F.count("*").cast("long").alias("requests"),
        count_if(status == 200).alias("ok"),
        count_if(status.isNotNull() & (status != 200)).alias("http_errors"),
        count_if(status.isNull()).alias("transport_errors"),
        count_if(F.col("attempts") > 1).alias("retried"),
        F.avg("attempts").alias("mean_attempts"),
        count_if(F.col("accepted")).alias("accepted"))


def duplicate_landings(raw: DataFrame) -> DataFrame:
    """Request ids that landed more than once, with their number of copies."""
    return (raw.groupBy("request_id")
            .agg(F.max("source").alias("source"), F.max("kind").alias("kind"),
                 F.max("city").alias("city"), F.max("run_ts").alias("run_ts"),
                 F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def station_availability(raw: DataFrame) -> DataFrame:
    """Per gauge station and day: requests, failures and usable payloads."""
    g = assess(raw.where(F.col("kind") == "gauge")).select(
        "request_id", "city", "station", F.col("source").alias("network"),
        F.to_date("run_ts").alias("day"), "status", F.col("reason").isNull().alias("usable"))
    once = g.dropDuplicates(["request_id"])
    failed = F.col("status").isNull() | (F.col("status") != 200)
    report = once.groupBy("city", "station", "network", "day").agg(
        F.count("*").cast("long").alias("requests"),
        F.sum(F.when(failed, 1).otherwise(0)).cast("long").alias("failed"),
        F.sum(F.when(F.col("usable"), 1).otherwise(0)).cast("long").alias("usable"))
    return report.withColumn("usable_share", F.col("usable") / F.col("requests"))


# A listed gauge id ending in this suffix is a dead copy of the id without it.
DEAD_ID_SUFFIX = "_"


def catalogue_station_audit(stations: DataFrame, raw: DataFrame) -> DataFrame:
    """Per (city, station, network): how the catalogue lists the id and how
    its requests fared, so that dead and doubled ids can be cleaned up.

    ``stations`` is the routed station catalogue (one row per list entry).
    Ids that were requested but are no longer listed appear with
    ``times_listed`` 0; listed ids never requested have 0 requests and a
    NULL ``usable_share``.  The landing side is reduced to one row per
    station before it meets the catalogue.
    """
    listed = stations.groupBy("city", "station", "network").agg(
        F.count("*").cast("long").alias("times_listed"),
        F.min("pos").cast("int").alias("first_pos"))
    base = F.when(F.col("station").endswith(DEAD_ID_SUFFIX),
                  F.expr(f"left(station, length(station) - {len(DEAD_ID_SUFFIX)})"))
    originals = listed.select("city", "network", F.col("station").alias("base_id"))
    listed = listed.withColumn("base_id", base) \
        .join(originals.withColumn("base_listed", F.lit(True)),
              ["city", "network", "base_id"], "left")
    used = station_availability(raw).groupBy("city", "station", "network").agg(
        F.sum("requests").cast("long").alias("requests"),
        F.sum("failed").cast("long").alias("failed"),
        F.sum("usable").cast("long").alias("usable"))
    audit = listed.join(used, ["city", "station", "network"], "full")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return audit.select(
        "city", "station", "network", zero("times_listed"), "first_pos",
        F.col("station").endswith(DEAD_ID_SUFFIX).alias("dead_suffix"),
        F.coalesce(F.col("base_listed"), F.lit(False)).alias("base_listed"),
        zero("requests"), zero("failed"), zero("usable"),
        (F.col("usable") / F.col("requests")).alias("usable_share"))


def _reading_time(network: str, r):
    text = jstr(r, GAUGE_TIME_FIELDS[network])
    if network == "SEPA":
        iso = F.regexp_replace(text, SEPA_TIMESTAMP, "$3-$2-$1T$4")
        return F.when(text.rlike(SEPA_TIMESTAMP), wall_clock(iso))
    return wall_clock(text)


def _reading_times():
    expr = None
    for network in GAUGE_NETWORKS:
        value = F.transform(F.col("records"), _time_reader(network))
        cond = F.col("source") == network
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _time_reader(network: str):
    def read(r):
        return _reading_time(network, r)
    return read


def gauge_staleness(raw: DataFrame) -> DataFrame:
    """For each usable gauge payload: newest reading time, its age at the run,
    and whether the last reading by position is the newest."""
    g = assess(raw.where((F.col("kind") == "gauge") & F.col("source").isin(*GAUGE_NETWORKS)))
    rows = g.select("request_id", "city", "station", F.col("source").alias("network"),
                    "run_ts", "reason", _reading_times().alias("times"))
    once = rows.dropDuplicates(["request_id"]).where(F.col("reason").isNull())
    newest = F.array_max("times")
    last = F.try_element_at(F.col("times"), F.lit(-1))
    return once.select(
        "request_id", "city", "station", "network", "run_ts",
        newest.alias("last_reading_at"),
        minutes_between(newest, F.col("run_ts")).alias("age_minutes"),
        F.when(last.isNotNull(), last == newest).alias("last_is_latest"))


def approx_reporting_stations(stats: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (city, station) pairs with usable readings per day.

    HyperLogLog++ with a 1% relative standard deviation keeps every day well
    inside a 5% error band without a shuffle of all distinct pairs.  A
    payload without a city or station id identifies no station and is not
    counted; its day still appears.
    """
    known = F.col("city").isNotNull() & F.col("station").isNotNull()
    pair = F.when(known, F.struct("city", "station"))
    return (stats.groupBy(F.to_date("run_ts").alias("day"))
            .agg(F.approx_count_distinct(pair, rsd).alias("stations")))


def _valid_times():
    """Valid time of every record as a wall clock; daily records at midnight."""
    expr = None
    daily = F.col("kind") == "daily"
    for (source, kind), path in TIME_FIELDS.items():
        if kind == "observation":
            continue
        cond = (F.col("source") == source) & (F.col("kind") == kind)
        value = F.transform(F.col("records"), _valid_reader(path, kind == "daily"))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    om = F.col("source").isin(*OPENMETEO_SOURCES)
    om_times = F.transform(F.col("om").getField("time"), wall_clock)
    om_times = F.when(daily, F.transform(om_times, lambda t: F.to_date(t).cast("timestamp_ntz"))) \
        .otherwise(om_times)
    return expr.when(om, om_times)


def _valid_reader(path: str, daily: bool):
    def read(r):
        t = wall_clock(jstr(r, path))
        return F.to_date(t).cast("timestamp_ntz") if daily else t
    return read


def _expected():
    expr = F.lit(None).cast("int")
    for (source, kind), n in EXPECTED_RECORDS.items():
        expr = F.when((F.col("source") == source) & (F.col("kind") == kind), F.lit(n)).otherwise(expr)
    return expr


def forecast_horizon_audit(raw: DataFrame) -> DataFrame:
    """Record count and valid-time range of each accepted forecast payload
    against the horizon its request asked for."""
    landed = raw.where(F.col("kind").isin("hourly", "daily")
                       & F.col("source").isin(*FORECAST_SOURCES))
    rows = assess(landed).select("request_id", "city", "source", "kind", "run_ts", "reason",
                                 F.col("n_records").alias("records"),
                                 _valid_times().alias("valid"))
    once = rows.dropDuplicates(["request_id"]).where(F.col("reason").isNull())
    expected = _expected()
    return once.select(
        "request_id", "city", "source", "kind", "run_ts", "records",
        expected.alias("expected"),
        F.when(expected.isNotNull(), F.col("records") == expected).alias("complete"),
        F.array_min("valid").alias("first_valid"), F.array_max("valid").alias("last_valid"))


def clock_change_audit(raw: DataFrame) -> DataFrame:
    """AccuWeather payloads whose records mix UTC offsets or repeat a wall-clock
    time, as happens across the autumn clock change."""
    landed = raw.where((F.col("source") == "AccuWeather") & F.col("kind").isin("hourly", "daily"))
    texts = F.when(F.col("kind") == "hourly",
                   F.transform(F.col("records"), lambda r: jstr(r, "$.DateTime"))) \
        .otherwise(F.transform(F.col("records"), lambda r: jstr(r, "$.Date")))
    rows = assess(landed).select("request_id", "city", "kind", "run_ts", "reason",
                                 texts.alias("texts"))
    once = rows.dropDuplicates(["request_id"]).where(F.col("reason").isNull())
    walls = F.transform(F.col("texts"), wall_clock)
    offsets = F.array_distinct(F.filter(F.transform(F.col("texts"), offset_text),
                                        lambda o: o.isNotNull()))
    repeated = (F.size(walls) - F.size(F.array_distinct(walls))).cast("int")
    out = once.select("request_id", "city", "kind", "run_ts", offsets.alias("offsets"),
                      repeated.alias("repeated"))
    return out.where((F.size("offsets") > 1) | (F.col("repeated") > 0))


def forecast_run_audit(sites: DataFrame, raw: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Every forecast that each hourly run planned, and the stage at which it was lost.

    A run is an hour in which any request landed.  It plans an hourly and a daily forecast of each
    model for every place of the catalogue.
    """
    key = ["run_hour", "city", "model", "kind"]
    run_hour = hour_floor("run_ts").alias("run_hour")
    # One array of all run hours, a few thousand a year, goes to every place.
    hours = raw.agg(F.collect_set(run_hour).alias("hours"))
    plan = (sites.select("city").distinct().withColumn("hours", hours.scalar())
            .select("city", F.explode("hours").alias("run_hour"))
            .withColumn("model", F.explode(F.array(*map(F.lit, FORECAST_SOURCES))))
            .withColumn("kind", F.explode(F.array(F.lit("hourly"), F.lit("daily")))))
    once = assess(raw.where(F.col("kind").isin("hourly", "daily"))).select(
        "request_id", run_hour, "city", F.col("source").alias("model"), "kind", "n_records",
        F.col("reason").isNull().alias("ok")).dropDuplicates(["request_id"])
    landed = once.groupBy(*key).agg(F.count("*").alias("requests"), F.count(F.when(F.col("ok"), 1)).alias("accepted"),
                                    F.sum(F.when(F.col("ok"), F.col("n_records"))).alias("records"))
    rows = [t.select(F.col("ForecastTaken").alias("run_hour"), "city", "model", F.lit(kind).alias("kind"))
            for t, kind in ((hourly, "hourly"), (daily, "daily"))]
    stored = rows[0].unionByName(rows[1]).groupBy(*key).agg(F.count("*").alias("stored"))
    counts = plan.join(landed, key, "left").join(stored, key, "left").fillna(0, ["requests", "accepted", "records", "stored"])
    state = (F.when(F.col("requests") == 0, "not_landed").when(F.col("accepted") == 0, "rejected")
             .when(F.col("stored") == 0, "not_stored").when(F.col("stored") < F.col("records"), "short")
             .when(F.col("stored") > F.col("records"), "surplus").otherwise("stored"))
    return counts.select(*key, "requests", "accepted", "records", "stored", state.alias("state"))
