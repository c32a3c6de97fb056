"""The forecast board: every city's next hours, the models side by side on one clock."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions import date_time
from isobar.functions.literals import ntz
from isobar.operators.verification import KMH_PER_MS, LOCAL_TIME_MODELS, WIND_IN_MS, utc_clock

#: The board's column for each model.
BOARD_MODELS = {"AccuWeather": "accuweather", "OpenMeteo-ECMWF": "ecmwf", "OpenMeteo-GFSHRRR": "gfs", "MetOffice": "metoffice"}
HORIZON = timedelta(hours=48)


def forecast_board(hourly: DataFrame, as_of_local: datetime, as_of_utc: datetime) -> DataFrame:
    """The newest forecast of each model for every city and hour of the next 48, with their means.

    Valid times are in UTC; those stored as local times are converted, and left out where a clock change
    repeats or skips them.  A model's newest issue up to ``as_of`` counts, the largest id if
    several tie.  Means are over the models that have a value; wind is in m/s.
    """
    stored, is_local = date_time("Date", "Time"), F.col("model").isin(*LOCAL_TIME_MODELS)
    # Dates around the horizon, so that other partitions and row groups are not read.
    near = hourly.where(F.col("Date").between(F.lit(as_of_utc.date() - timedelta(days=1)),
                                              F.lit((as_of_utc + HORIZON).date() + timedelta(days=1)))
                        & F.col("Time").isNotNull() & (F.col("ForecastTaken") <= ntz(as_of_local))
                        & F.col("model").isin(*BOARD_MODELS))
    clock = F.broadcast(utc_clock(near.where(is_local), local=stored, at=lambda t: t["local"]))  # at most four days of hours
    timed = near.withColumn("_local", F.when(is_local, stored)).join(clock, F.col("_local") == F.col("local"), "left")
    valid_at = F.when(is_local, F.col("utc")).otherwise(stored)
    measures = ["Temperature", "RainProbability", "RainVolume", "WindSpeed"]
    rows = timed.select("city", "model", "ForecastTaken", "id", valid_at.alias("valid_at"),
                        *[F.col(m).cast("double").alias(m) for m in measures])
    ahead = rows.where((F.col("valid_at") > ntz(as_of_utc)) & (F.col("valid_at") <= ntz(as_of_utc + HORIZON)))
    newest = ahead.groupBy("city", "valid_at", "model").agg(
        F.max(F.struct("ForecastTaken", "id", *measures)).alias("w")).select("city", "valid_at", "model", "w.*")
    wind = F.when(F.col("model").isin(*WIND_IN_MS), F.col("WindSpeed")).otherwise(F.col("WindSpeed") / KMH_PER_MS)
    return newest.groupBy("city", "valid_at").agg(
        F.count("*").cast("int").alias("models"),
        *[F.max(F.when(F.col("model") == model, F.col("Temperature"))).alias(name) for model, name in BOARD_MODELS.items()],
        F.avg("Temperature").alias("temperature"), F.avg("RainProbability").alias("rain_probability"),
        F.avg("RainVolume").alias("rain_volume"), F.avg(wind).alias("wind_speed"))
