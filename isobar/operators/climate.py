"""Reports over stored observations: daily summaries, rolling rain, gaps,
rankings and feed freshness.

Per-city time series are first reduced to one row per observed hour.  The
trailing-24-hour sum and the gap search then work within (city, day) buckets
(plus one neighbouring day), so no task ever holds a whole city's history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions import date_time, hours_between, micros_between
from isobar.functions.literals import ntz
from isobar.operators.forecasts import FORECAST_SOURCES

DAY_MICROS = 86_400_000_000
TOP_CITIES = 5


def _d(name):
    return F.col(name).cast("double")


def observed_daily_summary(obs: DataFrame) -> DataFrame:
    """Per (city, Date): rows, hours, temperature range and mean, rainfall."""
    dated = obs.where(F.col("Date").isNotNull())
    per_time = dated.groupBy("city", "Date", "Time").agg(
        F.count("*").alias("rows"), F.min(_d("Temperature")).alias("tmin"),
        F.max(_d("Temperature")).alias("tmax"), F.avg(_d("Temperature")).alias("tmean"),
        F.sum(_d("AvgRainfall")).alias("rain_sum"), F.count("AvgRainfall").alias("rain_n"),
        F.max(_d("MaxRainfall")).alias("rain_max"))
    return per_time.groupBy("city", "Date").agg(
        F.sum("rows").cast("long").alias("rows"), F.count("Time").cast("long").alias("hours"),
        F.min("tmin").alias("temp_min"), F.max("tmax").alias("temp_max"),
        F.avg(F.when(F.col("Time").isNotNull(), F.col("tmean"))).alias("temp_mean"),
        (F.sum("rain_sum") / F.sum("rain_n")).alias("rain_mean"),
        F.max("rain_max").alias("rain_max"))


def _hour_rain(obs: DataFrame) -> DataFrame:
    timed = obs.where(F.col("Date").isNotNull() & F.col("Time").isNotNull())
    return timed.groupBy("city", "Date", "Time").agg(
        F.avg(_d("AvgRainfall")).alias("hour_rain"))


def rolling_rain_24h(obs: DataFrame) -> DataFrame:
    """Gauge rainfall summed over the trailing 24 hours, (t - 24h, t].

    Each observed hour is placed in its own day's bucket and, as context, in
    the next day's; a window over one bucket then sees every row of its frame.
    """
    hours = _hour_rain(obs).withColumn("t", date_time("Date", "Time")) \
        .where(F.col("t").isNotNull())
    hours = hours.withColumn("us", micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), "t"))
    own_day = F.to_date("t")
    placed = hours.select("*", F.explode(F.array(own_day, F.date_add(own_day, 1))).alias("bucket"))
    w = Window.partitionBy("city", "bucket").orderBy("us").rangeBetween(-(DAY_MICROS - 1), 0)
    rolled = placed.select(
        "city", "Date", "Time", "hour_rain", "bucket", "t",
        F.sum("hour_rain").over(w).alias("rain_24h"),
        F.count("hour_rain").over(w).cast("int").alias("hours_present"))
    return rolled.where(F.col("bucket") == F.to_date("t")).select(
        "city", "Date", "Time", "hour_rain", "rain_24h", "hours_present")


def observation_gaps(obs: DataFrame) -> DataFrame:
    """Maximal runs of whole hours with no observation between observed hours.

    Gaps inside one day come from a window over (city, day); gaps that cross
    midnight come from a window over one summary row per (city, day).
    """
    timed = obs.where(F.col("Date").isNotNull() & F.col("Time").isNotNull())
    present = timed.select("city", F.date_trunc("HOUR", date_time("Date", "Time"))
                           .cast("timestamp_ntz").alias("hour")) \
        .where(F.col("hour").isNotNull()).distinct() \
        .withColumn("day", F.to_date("hour"))
    w_day = Window.partitionBy("city", "day").orderBy("hour")
    inside = present.select("city", F.lag("hour").over(w_day).alias("before"),
                            F.col("hour").alias("after"))
    days = present.groupBy("city", "day").agg(F.min("hour").alias("first"),
                                               F.max("hour").alias("last"))
    w_city = Window.partitionBy("city").orderBy("day")
    across = days.select("city", F.lag("last").over(w_city).alias("before"),
                         F.col("first").alias("after"))
    pairs = inside.unionByName(across).where(F.col("before").isNotNull())
    gaps = pairs.withColumn("missing_hours", hours_between("before", "after") - 1) \
        .where(F.col("missing_hours") > 0)
    return gaps.select("city", (F.col("before") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                       (F.col("after") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
                       F.col("missing_hours").cast("long").alias("missing_hours"))


def city_rain_ranking(obs: DataFrame, top: int = TOP_CITIES) -> DataFrame:
    """The wettest cities of each observed day, ties by city name.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each day's candidates are cut to k per map task.
    """
    day_rain = _hour_rain(obs).groupBy("city", "Date").agg(F.sum("hour_rain").alias("day_rain")) \
        .where(F.col("day_rain").isNotNull())
    w = Window.partitionBy("Date").orderBy(F.col("day_rain").desc(), F.col("city"))
    ranked = day_rain.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("Date", "rank", "city", "day_rain")


def freshness_report(sites: DataFrame, hourly: DataFrame, obs: DataFrame,
                     as_of: datetime) -> DataFrame:
    """Per catalogued city and feed: when it was last issued or observed and
    how many whole hours before the cycle time that was."""
    feeds = [*FORECAST_SOURCES, "observation"]
    grid = sites.select("city", F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"))
    models = hourly.groupBy("city", F.col("model").alias("feed")) \
        .agg(F.max("ForecastTaken").alias("last_at"))
    observed = obs.where(F.col("Date").isNotNull() & F.col("Time").isNotNull()) \
        .groupBy("city").agg(F.max(date_time("Date", "Time")).alias("last_at")) \
        .select("city", F.lit("observation").alias("feed"), "last_at")
    last = models.where(F.col("feed").isin(*FORECAST_SOURCES)).unionByName(observed)
    report = grid.join(last, ["city", "feed"], "left")
    return report.select("city", "feed", "last_at",
                         hours_between("last_at", ntz(as_of)).alias("hours_behind"))
