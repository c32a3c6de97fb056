"""Schemas of the landing table and of the three stored tables.

Stored measures are 4-byte floats, as the tables were declared.  The model
column is one lower-case ``model`` column.  Tables written by this library
add ``request_id`` and ``pos`` so that a replayed payload is recognised
exactly, whatever its 64-bit ``id``.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_PAYLOADS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("city", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

CITY_SITES = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("locationkey", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("rainfall_stations", T.ArrayType(T.StringType())),
    T.StructField("geohash", T.StringType()),
])

HOURLY_MEASURES = ["Temperature", "WindSpeed", "WindDirection",
                   "RainProbability", "RainVolume"]
DAILY_MEASURES = ["MinTemperature", "MaxTemperature", "WindSpeed",
                  "WindDirection", "RainProbability", "RainVolume"]
OBSERVATION_MEASURES = ["Temperature", "WindSpeed"]
RAINFALL = ["MaxRainfall", "MinRainfall", "AvgRainfall"]


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


HOURLY_FORECAST = T.StructType(
    [_f("id", T.LongType()), _f("Date", T.DateType()), _f("Time", T.StringType()),
     _f("city", T.StringType()), _f("model", T.StringType()),
     _f("ForecastTaken", T.TimestampNTZType())]
    + [_f(m, T.FloatType()) for m in HOURLY_MEASURES])

DAILY_FORECAST = T.StructType(
    [_f("id", T.LongType()), _f("Date", T.DateType()),
     _f("city", T.StringType()), _f("model", T.StringType()),
     _f("ForecastTaken", T.TimestampNTZType())]
    + [_f(m, T.FloatType()) for m in DAILY_MEASURES])

OBSERVATIONS = T.StructType(
    [_f("id", T.LongType()), _f("Date", T.DateType()), _f("Time", T.StringType()),
     _f("city", T.StringType()), _f("Temperature", T.FloatType()),
     _f("WindSpeed", T.FloatType()), _f("WindDirection", T.StringType())]
    + [_f(m, T.FloatType()) for m in RAINFALL])

LINEAGE = [_f("request_id", T.StringType()), _f("pos", T.IntegerType())]

STORED = {
    "hourly_forecast": HOURLY_FORECAST,
    "daily_forecast": DAILY_FORECAST,
    "observations": OBSERVATIONS,
}

REJECTS = T.StructType([
    _f("request_id", T.StringType()), _f("city", T.StringType()),
    _f("source", T.StringType()), _f("kind", T.StringType()),
    _f("station", T.StringType()), _f("run_ts", T.TimestampNTZType()),
    _f("status", T.IntegerType()), _f("reason", T.StringType()),
])


def with_lineage(schema: T.StructType) -> T.StructType:
    """A stored-table schema plus the columns that identify the source record."""
    return T.StructType(list(schema.fields) + LINEAGE)


def as_stored(schema: T.StructType) -> T.StructType:
    """The same columns with float measures widened to doubles and ids as text.

    Tables this library declares keep measures as read from the payloads.
    """
    def stored(field: T.StructField) -> T.DataType:
        if field.name == "id":
            return T.StringType()
        return T.DoubleType() if isinstance(field.dataType, T.FloatType) else field.dataType

    return T.StructType([_f(f.name, stored(f)) for f in schema.fields])


# Tables written by the ingest jobs: lineage columns identify the record.
STORED_HOURLY = with_lineage(as_stored(HOURLY_FORECAST))
STORED_DAILY = with_lineage(as_stored(DAILY_FORECAST))
STORED_OBSERVATIONS = T.StructType(
    list(as_stored(OBSERVATIONS).fields)
    + [_f("request_id", T.StringType()), _f("run_ts", T.TimestampNTZType())])

GAUGE_HISTORY = T.StructType([
    _f("city", T.StringType()), _f("station", T.StringType()), _f("network", T.StringType()),
    _f("read_at", T.TimestampNTZType()), _f("rain", T.DoubleType()), _f("run_ts", T.TimestampNTZType()),
])
