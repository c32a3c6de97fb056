"""Forecast vintages: the latest issue, revisions between issues, model spread.

"Latest" is an aggregation, ``max(struct(ForecastTaken, id, ...))``, so even a
valid hour forecast by many issues is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.schemas import DAILY_MEASURES, HOURLY_MEASURES

PERCENTILE_ACCURACY = 10_000


def _latest(stored: DataFrame, key: list[str], measures: list[str]) -> DataFrame:
    best = stored.groupBy(*key).agg(F.max(F.struct(
        "ForecastTaken", "id", *[F.col(m).cast("double").alias(m) for m in measures])).alias("b"))
    return best.select(*key, "b.ForecastTaken", "b.id", *[f"b.{m}" for m in measures])


def latest_hourly_vintage(hourly: DataFrame) -> DataFrame:
    """Per (city, model, Date, Time): the latest issue, ties to the larger id."""
    valid = hourly.where(F.col("Date").isNotNull() & F.col("Time").isNotNull())
    return _latest(valid, ["city", "model", "Date", "Time"], HOURLY_MEASURES)


def latest_daily_vintage(daily: DataFrame) -> DataFrame:
    """Per (city, model, Date): the latest issue, ties to the larger id."""
    return _latest(daily.where(F.col("Date").isNotNull()), ["city", "model", "Date"], DAILY_MEASURES)


def forecast_revisions(hourly: DataFrame) -> DataFrame:
    """Change of temperature, rain probability and volume between issues.

    The window holds the issues of one valid hour of one model and city, so
    its size is bounded by the forecast horizon, not by the data volume.
    """
    valid = hourly.where(F.col("Date").isNotNull() & F.col("Time").isNotNull())
    key = ["city", "model", "Date", "Time"]
    issues = valid.groupBy(*key, "ForecastTaken").agg(F.max(F.struct(
        "id", *[F.col(m).cast("double").alias(m)
                for m in ("Temperature", "RainProbability", "RainVolume")])).alias("b"))
    w = Window.partitionBy(*key).orderBy("ForecastTaken")
    prev = lambda c: F.lag(c).over(w)
    out = issues.select(
        *key, "ForecastTaken", prev("ForecastTaken").alias("prev_taken"),
        (F.col("b.Temperature") - prev("b.Temperature")).alias("temp_change"),
        (F.col("b.RainProbability") - prev("b.RainProbability")).alias("prob_change"),
        (F.col("b.RainVolume") - prev("b.RainVolume")).alias("rain_change"))
    return out.where(F.col("prev_taken").isNotNull())


def model_spread(latest: DataFrame) -> DataFrame:
    """Per (city, valid hour): range of the models' latest temperatures and
    the number of models expecting rain (probability of 50 or more)."""
    spread = latest.groupBy("city", "Date", "Time").agg(
        F.count("Temperature").cast("int").alias("n_models"),
        F.min("Temperature").alias("temp_min"), F.max("Temperature").alias("temp_max"),
        F.count(F.when(F.col("RainProbability") >= 50, 1)).cast("int").alias("models_wet"))
    return spread.where(F.col("n_models") >= 2).select(
        "city", "Date", "Time", "n_models", "temp_min", "temp_max",
        (F.col("temp_max") - F.col("temp_min")).alias("spread"), "models_wet")


def hourly_daily_rain_consistency(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily rain forecast against the same issue's 24 hourly values of the day."""
    key = ["city", "model", "ForecastTaken", "Date"]
    per_hour = (hourly.where(F.col("Date").isNotNull() & F.col("Time").isNotNull())
                .groupBy(*key, "Time").agg(F.avg(F.col("RainVolume").cast("double")).alias("v")))
    per_day = per_hour.groupBy(*key).agg(F.count("v").alias("hours"),
                                          F.sum("v").alias("hourly_sum"))
    daily_rain = daily.groupBy(*key).agg(
        F.avg(F.col("RainVolume").cast("double")).alias("daily_rain"))
    joined = daily_rain.where(F.col("daily_rain").isNotNull()) \
        .join(per_day.where(F.col("hours") == 24), key)
    return joined.select(*key, "daily_rain", "hourly_sum",
                         (F.col("daily_rain") - F.col("hourly_sum")).alias("diff"))


def approx_rain_quantiles(hourly: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of hourly rain per city and model."""
    rain = hourly.where(F.col("RainVolume").isNotNull())
    q = F.percentile_approx(F.col("RainVolume").cast("double"), [0.5, 0.9, 0.99],
                            PERCENTILE_ACCURACY)
    out = rain.groupBy("city", "model").agg(F.count("*").alias("n"), q.alias("q"))
    return out.select("city", "model", "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
