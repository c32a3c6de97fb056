"""Retention and rain-volume back-fill of the stored tables.

The cycle time ``as_of`` is always an argument, on the same zone-less wall
clock as the stored timestamps.  Retention deletes with a strict ``<`` and
keeps rows whose key is NULL.  The back-fill of the 01-hour cycle replaces
the rain volume of every daily row dated yesterday with one all-city Met
Office hourly total, NULL included.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.literals import day as day_lit
from isobar.functions.literals import ntz

# Days each stored table keeps, counted back from the cycle time.
RETENTION_DAYS = {"observations": 21, "hourly_forecast": 7, "daily_forecast": 21}
BACKFILL_HOUR = 1
BACKFILL_MODEL = "MetOffice"


def _keep(df: DataFrame, expired) -> DataFrame:
    return df.where(~F.coalesce(expired, F.lit(False)))


def retain_observations(obs: DataFrame, as_of: datetime) -> DataFrame:
    """Drop observations dated (as midnight) before ``as_of`` minus 21 days."""
    cutoff = ntz(as_of - timedelta(days=RETENTION_DAYS["observations"]))
    return _keep(obs, F.col("Date").cast("timestamp_ntz") < cutoff)


def retain_hourly(hourly: DataFrame, as_of: datetime) -> DataFrame:
    """Drop hourly forecasts issued before ``as_of`` minus 7 days."""
    cutoff = ntz(as_of - timedelta(days=RETENTION_DAYS["hourly_forecast"]))
    return _keep(hourly, F.col("ForecastTaken") < cutoff)


def retain_daily(daily: DataFrame, as_of: datetime) -> DataFrame:
    """Drop daily forecasts issued before ``as_of`` minus 21 days."""
    cutoff = ntz(as_of - timedelta(days=RETENTION_DAYS["daily_forecast"]))
    return _keep(daily, F.col("ForecastTaken") < cutoff)


def yesterday_rain_total(hourly: DataFrame, as_of: datetime) -> DataFrame:
    """One row: yesterday and the sum of its Met Office hourly rain, as stored."""
    yesterday = as_of.date() - timedelta(days=1)
    rows = hourly.where((F.col("model") == BACKFILL_MODEL) & (F.col("Date") == day_lit(yesterday)))
    return rows.agg(F.sum(F.col("RainVolume").cast("double")).alias("total")) \
        .select(day_lit(yesterday).alias("day"), "total")


def _with_volume(daily: DataFrame, volume) -> DataFrame:
    return daily.select(*[volume.alias("RainVolume") if c == "RainVolume" else F.col(c)
                          for c in daily.columns])


def rain_backfill(daily: DataFrame, hourly: DataFrame, as_of: datetime) -> DataFrame:
    """In the 01-hour cycle, set yesterday's daily rain volume to the total.

    The total is a global aggregate, so exactly one row: it is broadcast and
    left-joined on the day, and the daily table is never shuffled.
    """
    if as_of.hour != BACKFILL_HOUR:
        return _with_volume(daily, F.col("RainVolume").cast("double"))
    total = yesterday_rain_total(hourly, as_of) \
        .select(F.col("day").alias("_day"), "total", F.lit(True).alias("_hit"))
    joined = daily.join(F.broadcast(total), daily["Date"] == total["_day"], "left")
    volume = F.when(F.col("_hit"), F.col("total")) \
        .otherwise(F.col("RainVolume").cast("double"))
    return _with_volume(joined, volume).select(*daily.columns)


def city_rain_totals(hourly: DataFrame, as_of: datetime) -> DataFrame:
    """Per city: yesterday's Met Office rain from each hour's latest issue."""
    yesterday = day_lit(as_of.date() - timedelta(days=1))
    rows = hourly.where((F.col("model") == BACKFILL_MODEL) & (F.col("Date") == yesterday))
    latest = rows.groupBy("city", "Time").agg(
        F.max(F.struct("ForecastTaken", F.col("RainVolume").cast("double").alias("v"))).alias("m"))
    return latest.groupBy("city").agg(F.sum("m.v").alias("city_total"))


def rain_backfill_by_city(daily: DataFrame, hourly: DataFrame, as_of: datetime) -> DataFrame:
    """Fill yesterday's Met Office daily rain per city from the latest hourly issues.

    Only the Met Office rows dated yesterday go through the join; every other
    row passes through without a shuffle.
    """
    yesterday = day_lit(as_of.date() - timedelta(days=1))
    target = F.coalesce((F.col("model") == BACKFILL_MODEL) & (F.col("Date") == yesterday),
                        F.lit(False))
    totals = city_rain_totals(hourly, as_of)
    untouched = _with_volume(daily.where(~target), F.col("RainVolume").cast("double"))
    updated = daily.where(target).join(totals, ["city"], "left")
    updated = _with_volume(updated, F.col("city_total")).select(*daily.columns)
    return untouched.unionByName(updated)


def maintenance_cycle(observations: DataFrame, hourly: DataFrame, daily: DataFrame,
                      as_of: datetime, scope: str = "global") -> dict[str, DataFrame]:
    """One cycle: retention on all three tables, then in the 01 hour the
    back-fill on the tables as they stand after retention."""
    obs = retain_observations(observations, as_of)
    h = retain_hourly(hourly, as_of)
    d = retain_daily(daily, as_of)
    if as_of.hour == BACKFILL_HOUR:
        d = (rain_backfill(d, h, as_of) if scope == "global"
             else rain_backfill_by_city(d, h, as_of))
    return {"observations": obs, "hourly_forecast": h, "daily_forecast": d}


def cycle_times(start: datetime, end: datetime) -> list[datetime]:
    """The cycle times of a replay: every hour from ``start`` to ``end``."""
    times, t = [], start
    while t <= end:
        times.append(t)
        t += timedelta(hours=1)
    return times


def maintenance_replay(hourly: DataFrame, daily: DataFrame, start: datetime,
                       end: datetime) -> DataFrame:
    """The daily table after replaying every hourly cycle from start to end.

    Retention cut-offs only move forward and each back-fill touches only its
    own day, so the replay composes into one plan: the final retention, plus
    for each 01-hour cycle c the Met Office total of day c-1 over the hourly
    rows still present at c.  A wall-clock hour that repeats (autumn clock
    change) has the same cycle time and changes nothing the second time.
    """
    backfills = [t for t in cycle_times(start, end) if t.hour == BACKFILL_HOUR]
    if not backfills:
        return _with_volume(retain_daily(daily, end), F.col("RainVolume").cast("double"))
    spark = daily.sparkSession
    keep_days = RETENTION_DAYS["hourly_forecast"]
    # One row per back-fill cycle: bounded by the days of the replay window.
    cycles = spark.createDataFrame(
        [((t.date() - timedelta(days=1)).isoformat(),
          (t - timedelta(days=keep_days)).strftime("%Y-%m-%d %H:%M:%S.%f")) for t in backfills],
        "day string, cutoff string",
    ).select(F.col("day").cast("date").alias("day"),
             F.col("cutoff").cast("timestamp_ntz").alias("cutoff"))
    days = [c.date() - timedelta(days=1) for c in backfills]
    met = hourly.where((F.col("model") == BACKFILL_MODEL)
                       & F.col("Date").between(day_lit(min(days)), day_lit(max(days))))
    present = met.join(F.broadcast(cycles), met["Date"] == cycles["day"]) \
        .where(~F.coalesce(F.col("ForecastTaken") < F.col("cutoff"), F.lit(False)))
    sums = present.groupBy("day").agg(F.sum(F.col("RainVolume").cast("double")).alias("total"))
    totals = cycles.select("day").join(sums, ["day"], "left") \
        .select(F.col("day").alias("_day"), "total", F.lit(True).alias("_hit"))
    kept = retain_daily(daily, end)
    joined = kept.join(F.broadcast(totals), kept["Date"] == totals["_day"], "left")
    volume = F.when(F.col("_hit"), F.col("total")).otherwise(F.col("RainVolume").cast("double"))
    return _with_volume(joined, volume).select(*daily.columns)
