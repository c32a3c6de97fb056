"""The rain gauges' history: timed readings of overlapping responses, merged reading by reading.

Every response repeats most of the one before it and corrects some of it.  For each gauge and
time the newest response that has a value decides, so a correction replaces the first value and a
later gap does not erase it.  That rule is a maximum, which gives the same history in whatever order
and however often responses land, and combines map-side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.functions import decimal_text, is_iso_datetime, jnum, jstr, wall_clock
from isobar.operators.observations import READINGS_PRESENT
from isobar.operators.payloads import GAUGE_NETWORKS, assess, quarantine_payloads

GAUGE = ["city", "station", "network"]
HISTORY_KEY = [*GAUGE, "read_at"]
#: Time and value of a reading in the networks that write ISO times and numbers.
READING_FIELDS = {"DEFRA": ("$.dateTime", "$.value"), "NRW": ("$.time", "$.value")}
DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2}:\d{2})$"
ALL_HOURS = (1 << 24) - 1


def _reading(at: Column, rain: Column) -> Column:
    return F.struct(at.alias("read_at"), rain.alias("rain"))


def _iso_reading(network: str):
    at, value = READING_FIELDS[network]
    return lambda r: _reading(F.when(is_iso_datetime(jstr(r, at)), wall_clock(jstr(r, at))), jnum(r, value))


def _day_first_reading(r: Column) -> Column:
    at = jstr(r, "$.Timestamp")
    iso = F.regexp_replace(at, DAY_FIRST, "$3-$2-$1 $4").try_cast("timestamp_ntz")
    return _reading(F.when(at.rlike(DAY_FIRST), iso), decimal_text(jstr(r, "$.Value")))


def newest_readings(readings: DataFrame) -> DataFrame:
    """One row per gauge and time: the value of the latest run, the largest if several tie."""
    return readings.groupBy(*HISTORY_KEY).agg(F.max(F.struct("run_ts", "rain")).alias("newest")) \
        .select(*HISTORY_KEY, "newest.rain", "newest.run_ts")


def gauge_history(raw: DataFrame) -> DataFrame:
    """The history that landed gauge responses give.

    A response counts when its container of readings was found.  Readings without a readable
    time or a number are left out, the others of the response are not.
    """
    network = F.col("source")
    landed = assess(raw.where((F.col("kind") == "gauge") & network.isin(*GAUGE_NETWORKS)))
    typed = F.when(network == "SEPA", F.transform("records", _day_first_reading))
    for name in READING_FIELDS:
        typed = typed.when(network == name, F.transform("records", _iso_reading(name)))
    counts = F.col("reason").isNull() | F.col("reason").isin(*READINGS_PRESENT)
    # Readings of responses that do not count are dropped here, after the one parse.
    rows = landed.select("city", "station", network.alias("network"), "run_ts",
                         F.explode(F.when(counts, typed)).alias("r"))
    return newest_readings(rows.select(*GAUGE, "run_ts", "r.read_at", "r.rain")
                           .where(F.col("read_at").isNotNull() & F.col("rain").isNotNull()))


def unreadable_responses(raw: DataFrame) -> DataFrame:
    """Gauge responses that give no readings, with the reason."""
    return quarantine_payloads(raw.where(F.col("kind") == "gauge")).where(~F.col("reason").isin(*READINGS_PRESENT))


def gauge_days(history: DataFrame) -> DataFrame:
    """``(city, station, network, Date, total)`` for the days that a gauge measured whole.

    A gauge measured a day when each of its 24 clock hours has a reading.
    """
    hour = F.expr("shiftleft(1, hour(read_at))")
    totals = history.groupBy(*GAUGE, F.to_date("read_at").alias("Date")).agg(
        F.sum("rain").alias("total"), F.bit_or(hour).alias("hours"))
    return totals.where(F.col("hours") == ALL_HOURS).drop("hours")


def measured_days(history: DataFrame) -> DataFrame:
    """``(city, Date, observed)``: the mean daily total of the city's gauges that measured the whole day."""
    return gauge_days(history).groupBy("city", "Date").agg(F.avg("total").alias("observed"))


def neighbour_check(history: DataFrame) -> DataFrame:
    """Each gauge's daily totals against the mean of the city's other gauges, over the days that both measured.

    ``missed_days`` had rain at every other gauge and none here, ``lone_days`` rain here only.  A day's
    other gauges are the city's sums less the gauge's own share, so gauges are never paired.
    """
    days = gauge_days(history)
    wet = (F.col("total") > 0).cast("int")
    city = days.groupBy("city", "Date").agg(F.count("*").alias("gauges"), F.sum("total").alias("sum"), F.sum(wet).alias("wet"))
    others, wet_others = F.col("gauges") - 1, F.col("wet") - wet
    # Exactly 0 where no other gauge had rain: a difference of sums may leave a rounding error.
    neighbours = F.when(wet_others == 0, 0.0).otherwise((F.col("sum") - F.col("total")) / others)
    count = lambda condition: F.count(F.when(condition, 1))
    checked = days.join(city, ["city", "Date"]).where(others > 0).groupBy(*GAUGE).agg(
        F.count("*").alias("days"), F.sum("total").alias("rain"), F.sum(neighbours).alias("neighbours"),
        count((wet == 0) & (wet_others == others)).alias("missed_days"),
        count((wet == 1) & (wet_others == 0)).alias("lone_days"))
    ratio = F.when(F.col("neighbours") != 0, F.col("rain") / F.col("neighbours"))
    return checked.select(*GAUGE, "days", "rain", "neighbours", ratio.alias("ratio"), "missed_days", "lone_days")
