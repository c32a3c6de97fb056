"""Normalisation of forecast payloads into typed hourly and daily rows.

Each provider's records become one struct per record, built with VARIANT
reads inside ``transform``; the per-payload array is deduplicated by request
id (copies of a landing are identical) and only then exploded, so the shuffle
carries compact typed arrays rather than raw bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.functions import date_of, hour_floor, jnum, jstr, nan_to_null, time_of, wall_clock
from isobar.operators.payloads import OPENMETEO_SOURCES, assess
from isobar.schemas import DAILY_MEASURES, HOURLY_MEASURES

FORECAST_SOURCES = ["AccuWeather", "OpenMeteo-ECMWF", "OpenMeteo-GFSHRRR", "MetOffice"]

# Record field paths of the array-of-records providers.
HOURLY_PATHS = {
    "AccuWeather": {"time": "$.DateTime", "Temperature": "$.Temperature.Value",
                    "WindSpeed": "$.Wind.Speed.Value",
                    "WindDirection": "$.Wind.Direction.Degrees",
                    "RainProbability": "$.RainProbability", "RainVolume": "$.Rain.Value"},
    "MetOffice": {"time": "$.time", "Temperature": "$.screenTemperature",
                  "WindSpeed": "$.windSpeed10m", "WindDirection": "$.windDirectionFrom10m",
                  "RainProbability": "$.probOfPrecipitation",
                  "RainVolume": "$.totalPrecipAmount"},
}
DAILY_PATHS = {
    "AccuWeather": {"time": "$.Date", "MinTemperature": "$.Temperature.Minimum.Value",
                    "MaxTemperature": "$.Temperature.Maximum.Value",
                    "WindSpeed": "$.Day.Wind.Speed.Value",
                    "WindDirection": "$.Day.Wind.Direction.Degrees",
                    "RainProbability": "$.Day.RainProbability",
                    "RainVolume": "$.Day.Rain.Value"},
    "MetOffice": {"time": "$.time", "MinTemperature": "$.nightMinScreenTemperature",
                  "MaxTemperature": "$.dayMaxScreenTemperature",
                  "WindSpeed": "$.midday10MWindSpeed",
                  "WindDirection": "$.midday10MWindDirection"},
}
# Met Office daily rain probability is the larger of day and night.
METOFFICE_DAY_NIGHT = ("$.dayProbabilityOfPrecipitation", "$.nightProbabilityOfPrecipitation")

MEASURES = {"hourly": HOURLY_MEASURES, "daily": DAILY_MEASURES}
PATHS = {"hourly": HOURLY_PATHS, "daily": DAILY_PATHS}


def _record_struct(source: str, kind: str, r: Column, clock) -> Column:
    paths = PATHS[kind][source]
    fields = [clock(jstr(r, paths["time"])).alias("valid_at")]
    for name in MEASURES[kind]:
        if source == "MetOffice" and kind == "daily" and name == "RainProbability":
            day, night = METOFFICE_DAY_NIGHT
            value = F.greatest(jnum(r, day), jnum(r, night))
        elif name in paths:
            value = jnum(r, paths[name])
        else:
            value = F.lit(None).cast("double")
        fields.append(value.alias(name))
    return F.struct(*fields)


def _record_builder(source: str, kind: str, clock):
    def build(r: Column) -> Column:
        return _record_struct(source, kind, r, clock)
    return build


def _openmeteo_struct(kind: str, om: Column, t: Column, i: Column, clock) -> Column:
    fields = [clock(t).alias("valid_at")]
    fields += [nan_to_null(F.get(om.getField(name), i)).alias(name) for name in MEASURES[kind]]
    return F.struct(*fields)


def _typed_records(kind: str, clock) -> Column:
    src = F.col("source")
    expr = None
    for source in FORECAST_SOURCES:
        if source in OPENMETEO_SOURCES:
            value = F.transform(F.col("om").getField("time"),
                                lambda t, i: _openmeteo_struct(kind, F.col("om"), t, i, clock))
        else:
            value = F.transform(F.col("records"), _record_builder(source, kind, clock))
        expr = F.when(src == source, value) if expr is None else expr.when(src == source, value)
    return expr


def forecast_records(raw: DataFrame, kind: str, sources=None, clock=wall_clock) -> DataFrame:
    """Accepted forecast payloads of one timestep, one row per record.

    Columns: request_id, pos, city, model, run_ts, ForecastTaken, valid_at
    and the timestep's measures.  Copies of a request id count once.  ``clock`` reads the valid
    time from its text; by default the wall clock as written.
    """
    if kind not in MEASURES:
        raise ValueError(f"invalid timestep {kind!r}: must be 'hourly' or 'daily'")
    sources = list(sources or FORECAST_SOURCES)
    landed = raw.where(F.col("source").isin(*sources) & (F.col("kind") == kind))
    typed = assess(landed).select("request_id", "city", "source", "run_ts", "reason",
                                  _typed_records(kind, clock).alias("recs"))
    once = typed.dropDuplicates(["request_id"]).where(F.col("reason").isNull())
    rows = once.select("request_id", "city", F.col("source").alias("model"), "run_ts",
                       F.posexplode("recs").alias("pos", "r"))
    return rows.select("request_id", F.col("pos").cast("int").alias("pos"), "city", "model",
                       "run_ts", hour_floor("run_ts").alias("ForecastTaken"),
                       F.col("r.valid_at").alias("valid_at"),
                       *[F.col(f"r.{m}").alias(m) for m in MEASURES[kind]])


HOURLY_COLUMNS = ["request_id", "pos", "city", "model", "ForecastTaken", "Date", "Time",
                  *HOURLY_MEASURES]
DAILY_COLUMNS = ["request_id", "pos", "city", "model", "ForecastTaken", "Date",
                 *DAILY_MEASURES]


def hourly_rows(raw: DataFrame, sources=None, keep_run_ts: bool = False) -> DataFrame:
    """Typed hourly forecast rows of every accepted hourly payload."""
    recs = forecast_records(raw, "hourly", sources)
    extra = ["run_ts"] if keep_run_ts else []
    return recs.select(*HOURLY_COLUMNS[:5], date_of("valid_at").alias("Date"),
                       time_of("valid_at").alias("Time"), *HOURLY_MEASURES, *extra)


def daily_rows(raw: DataFrame, sources=None, keep_run_ts: bool = False) -> DataFrame:
    """Typed daily forecast rows of every accepted daily payload."""
    recs = forecast_records(raw, "daily", sources)
    extra = ["run_ts"] if keep_run_ts else []
    return recs.select(*DAILY_COLUMNS[:5], date_of("valid_at").alias("Date"),
                       *DAILY_MEASURES, *extra)


def accuweather_hourly(raw: DataFrame) -> DataFrame:
    return hourly_rows(raw, ["AccuWeather"])


def accuweather_daily(raw: DataFrame) -> DataFrame:
    return daily_rows(raw, ["AccuWeather"])


def openmeteo_hourly(raw: DataFrame) -> DataFrame:
    return hourly_rows(raw, OPENMETEO_SOURCES)


def openmeteo_daily(raw: DataFrame) -> DataFrame:
    return daily_rows(raw, OPENMETEO_SOURCES)


def metoffice_hourly(raw: DataFrame) -> DataFrame:
    return hourly_rows(raw, ["MetOffice"])


def metoffice_daily(raw: DataFrame) -> DataFrame:
    return daily_rows(raw, ["MetOffice"])
