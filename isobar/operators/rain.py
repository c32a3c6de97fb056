"""Rain events: what a city's gauges measured, cut where it stayed dry, and how early it was forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions import date_time, hour_floor, hours_between
from isobar.operators.gauges import GAUGE
from isobar.operators.verification import WET_PROBABILITY

#: Wet hours that start further apart belong to different events.
HOURS_APART = 6


def hourly_rain(history: DataFrame) -> DataFrame:
    """``(city, hour, rain)``: the mean over the city's gauges of what each measured in a clock hour."""
    gauges = history.groupBy(*GAUGE, hour_floor("read_at").alias("hour")).agg(F.sum("rain").alias("rain"))
    return gauges.groupBy("city", "hour").agg(F.avg("rain").alias("rain"))


def rain_events(history: DataFrame) -> DataFrame:
    """One row for each rain event of a city, from its first wet hour to the end of its last.

    Hours without readings count as dry.  The windows run over one row for each wet hour of a city, a
    few thousand a year however many gauges it has.
    """
    by_time = Window.partitionBy("city").orderBy("hour")
    wet = hourly_rain(history).where(F.col("rain") > 0)
    dry_before = F.coalesce(hours_between(F.lag("hour").over(by_time), "hour") > HOURS_APART, F.lit(True))
    numbered = wet.withColumn("first", dry_before).withColumn("event", F.sum(F.col("first").cast("int")).over(by_time))
    return numbered.groupBy("city", "event").agg(
        F.min("hour").alias("started_at"), (F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("ended_at"),
        F.count("*").alias("wet_hours"), F.sum("rain").alias("rain"), F.max("rain").alias("peak_rain")).drop("event")


def rain_event_warnings(events: DataFrame, hourly: DataFrame) -> DataFrame:
    """For each event and model, the earliest issue from which on every issue forecast the event's first hour as wet.

    ``hourly`` has its times in UTC, like the events.  Of repeated rows of one issue the largest id
    counts.  ``warned_at`` and ``lead_hours`` are NULL where the newest issue gives no warning.
    """
    valid = hourly.where(F.col("RainProbability").isNotNull()).select(
        "city", "model", "id", "RainProbability", F.col("ForecastTaken").alias("issued"),
        date_time("Date", "Time").alias("started_at"))
    issues = (valid.where(F.col("issued") < F.col("started_at")).join(events.select("city", "started_at"), ["city", "started_at"])
              .groupBy("city", "started_at", "model", "issued").agg(F.max_by("RainProbability", "id").alias("p")))
    warns = F.col("p") >= WET_PROBABILITY
    # An event's first hour is forecast by the issues of two days, so the list stays short.
    found = issues.groupBy("city", "started_at", "model").agg(
        F.count("*").alias("issues"), F.collect_list(F.when(warns, F.col("issued"))).alias("warnings"),
        F.max(F.when(~warns, F.col("issued"))).alias("silent"))
    kept = F.filter("warnings", lambda t: F.col("silent").isNull() | (t > F.col("silent")))
    return (found.withColumn("warned_at", F.array_min(kept)).drop("warnings", "silent")
            .withColumn("lead_hours", hours_between("warned_at", "started_at").cast("int")))
