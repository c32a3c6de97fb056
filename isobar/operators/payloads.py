"""Assessment of landed payloads: parse once, find the records, give a reason.

Every landed body is parsed once into a Spark VARIANT.  From it the records
container of the payload's (source, kind) is located, and the first failing
check gives the row its reject reason:

``status``     status not 200, or NULL (transport error)
``no_body``    body NULL or only white space
``bad_json``   not valid JSON (truncated bodies land here)
``bad_shape``  no records container of the expected type
``empty``      zero records or readings
``ragged``     Open-Meteo arrays of unequal length
``bad_time``   a forecast record's time (or the last observation's) is not an
               ISO date-time; daily kinds may give a date alone
``bad_value``  gauges: a NULL or non-numeric value among the last four readings

Accepted payloads have no reason.  Extra fields never cause rejection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.functions import decimal_text, is_iso_datetime, jnum, jstr

# Where the array of records sits, per (source, kind).  Met Office uses only
# its first feature.
RECORD_PATHS = {
    ("AccuWeather", "hourly"): "$",
    ("AccuWeather", "daily"): "$.DailyForecasts",
    ("MetOffice", "hourly"): "$.features[0].properties.timeSeries",
    ("MetOffice", "daily"): "$.features[0].properties.timeSeries",
    ("MetOffice", "observation"): "$",
    ("DEFRA", "gauge"): "$.items",
    ("NRW", "gauge"): "$.parameterReadings",
    ("SEPA", "gauge"): "$",
}
# Open-Meteo holds parallel arrays in one object per timestep.
OPENMETEO_SOURCES = ["OpenMeteo-ECMWF", "OpenMeteo-GFSHRRR"]
OPENMETEO_FIELDS = {
    "hourly": {"Temperature": "temperature_2m", "WindSpeed": "wind_speed_10m",
               "WindDirection": "wind_direction_10m",
               "RainProbability": "precipitation_probability", "RainVolume": "rain"},
    "daily": {"MinTemperature": "temperature_2m_min", "MaxTemperature": "temperature_2m_max",
              "WindSpeed": "wind_speed_10m_max", "WindDirection": "wind_direction_10m_dominant",
              "RainProbability": "precipitation_probability_max", "RainVolume": "rain_sum"},
}
# The valid-time field of a record, per (source, kind).
TIME_FIELDS = {
    ("AccuWeather", "hourly"): "$.DateTime",
    ("AccuWeather", "daily"): "$.Date",
    ("MetOffice", "hourly"): "$.time",
    ("MetOffice", "daily"): "$.time",
    ("MetOffice", "observation"): "$.datetime",
}
GAUGE_NETWORKS = ["DEFRA", "NRW", "SEPA"]
LAST_READINGS = 4

LANDING_KEYS = ["request_id", "city", "source", "kind", "station", "run_ts",
                "status", "attempts"]


def _is(source: str, kind: str) -> Column:
    return (F.col("source") == source) & (F.col("kind") == kind)


def size_of(arr: Column) -> Column:
    """Array length, NULL for a NULL array whatever the legacy size setting."""
    return F.when(arr.isNotNull(), F.size(arr))


def last_n(values: Column, n: int = LAST_READINGS) -> Column:
    """The last ``n`` elements by position, or all of them if there are fewer.

    ``slice(a, -n, n)`` would be empty for shorter arrays, hence the clamp.
    """
    return F.slice(values, F.greatest(F.size(values) - (n - 1), F.lit(1)), n)


def _records(doc: Column) -> Column:
    expr = None
    for (source, kind), path in RECORD_PATHS.items():
        value = F.try_variant_get(doc, path, "array<variant>")
        expr = F.when(_is(source, kind), value) if expr is None else expr.when(_is(source, kind), value)
    return expr


def _gauge_values(records: Column) -> Column:
    """Reading values per network, in array order; NULL where not a number."""
    return (F.when(F.col("source").isin("DEFRA", "NRW") & (F.col("kind") == "gauge"),
                   F.transform(records, lambda r: jnum(r, "$.value")))
            .when(_is("SEPA", "gauge"),
                  F.transform(records, lambda r: decimal_text(jstr(r, "$.Value")))))


OPENMETEO_COLUMNS = ["Temperature", "MinTemperature", "MaxTemperature", "WindSpeed",
                     "WindDirection", "RainProbability", "RainVolume"]


def _openmeteo_block(doc: Column) -> Column:
    """Typed parallel arrays of an Open-Meteo payload, NULL for other sources.

    Both timesteps share one struct type; a column the timestep lacks is NULL.
    """
    def block(kind: str) -> Column:
        base = f"$.{kind}"
        wanted = OPENMETEO_FIELDS[kind]
        fields = [F.try_variant_get(doc, base, "struct<>").isNotNull().alias("ok"),
                  F.try_variant_get(doc, f"{base}.time", "array<string>").alias("time")]
        for name in OPENMETEO_COLUMNS:
            value = (F.try_variant_get(doc, f"{base}.{wanted[name]}", "array<double>")
                     if name in wanted else F.lit(None).cast("array<double>"))
            fields.append(value.alias(name))
        return F.struct(*fields)
    om = F.col("source").isin(*OPENMETEO_SOURCES)
    return (F.when(om & (F.col("kind") == "hourly"), block("hourly"))
            .when(om & (F.col("kind") == "daily"), block("daily")))


def _shape_ok(records: Column, om: Column) -> Column:
    return F.when(om.isNotNull(), om.getField("ok")).otherwise(records.isNotNull())


def _record_count(records: Column, om: Column) -> Column:
    return F.coalesce(size_of(records), size_of(om.getField("time")), F.lit(0))


def _ragged(om: Column) -> Column:
    """Any present Open-Meteo array whose length differs from ``time``."""
    n = size_of(om.getField("time"))
    unequal = [F.coalesce(size_of(om.getField(name)) != n, F.lit(False))
               for name in OPENMETEO_COLUMNS]
    return F.coalesce(F.greatest(*unequal), F.lit(False))


def _time_is_bad(path: str, allow_date: bool):
    def check(r: Column) -> Column:
        return ~is_iso_datetime(jstr(r, path), allow_date)
    return check


def _bad_time(records: Column, om: Column) -> Column:
    daily = F.col("kind") == "daily"
    expr = None
    for (source, kind), path in TIME_FIELDS.items():
        allow_date = kind == "daily"
        if kind == "observation":
            last = F.try_element_at(records, F.lit(-1))
            check = ~is_iso_datetime(jstr(last, path))
        else:
            check = F.exists(records, _time_is_bad(path, allow_date))
        expr = F.when(_is(source, kind), check) if expr is None else expr.when(_is(source, kind), check)
    om_check = F.when(daily, F.exists(om.getField("time"), lambda t: ~is_iso_datetime(t, True))) \
        .otherwise(F.exists(om.getField("time"), lambda t: ~is_iso_datetime(t, False)))
    expr = expr.when(F.col("source").isin(*OPENMETEO_SOURCES), om_check)
    return F.coalesce(expr, F.lit(False))


def _with_document(raw: DataFrame) -> DataFrame:
    """Landed rows with ``doc``, the JSON value that is their whole body; NULL if it is none.

    The parser stops after a complete value, whatever follows.  So each body is parsed as the first of two
    elements, the second being its own hash: only one whole value leaves exactly these two.
    """
    mark = F.xxhash64("body")
    pair = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(","), mark.cast("string"), F.lit("]")))
    parsed = raw.select(*LANDING_KEYS, "body", mark.alias("mark"), pair.alias("pair"))
    whole = F.try_variant_get("pair", "$[1]", "long") == F.col("mark")
    return parsed.select(*LANDING_KEYS, "body", F.when(whole, F.try_variant_get("pair", "$[0]", "variant")).alias("doc"))


def assess(raw: DataFrame) -> DataFrame:
    """Landed rows with their parsed document, records and reject reason.

    Output columns: the landing keys, ``doc`` (VARIANT), ``records``
    (array<variant>, NULL for Open-Meteo), ``om`` (typed Open-Meteo arrays),
    ``values`` (gauge readings), ``n_records`` and ``reason`` (NULL when
    accepted).  Nothing here shuffles; copies of a request are still present.
    """
    shaped = _with_document(raw).select(
        *LANDING_KEYS, "body", "doc",
        _records(F.col("doc")).alias("records"),
        _openmeteo_block(F.col("doc")).alias("om"))
    with_values = shaped.withColumn("values", _gauge_values(F.col("records")))
    records, om, values = F.col("records"), F.col("om"), F.col("values")
    status = F.col("status")
    is_gauge = F.col("kind") == "gauge"
    reason = (
        F.when(status.isNull() | (status != 200), F.lit("status"))
        .when(F.col("body").isNull() | F.col("body").rlike(r"^\s*$"), F.lit("no_body"))
        .when(F.col("doc").isNull(), F.lit("bad_json"))
        .when(~_shape_ok(records, om), F.lit("bad_shape"))
        .when(_record_count(records, om) == 0, F.lit("empty"))
        .when(F.col("source").isin(*OPENMETEO_SOURCES) & _ragged(om), F.lit("ragged"))
        .when(~is_gauge & _bad_time(records, om), F.lit("bad_time"))
        .when(is_gauge & F.exists(last_n(values), lambda v: v.isNull()), F.lit("bad_value"))
    )
    return with_values.select(
        *LANDING_KEYS, "doc", "records", "om", "values",
        _record_count(records, om).cast("int").alias("n_records"),
        reason.alias("reason"))


REJECT_COLUMNS = ["request_id", "city", "source", "kind", "station", "run_ts",
                  "status", "reason"]


def quarantine_payloads(raw: DataFrame) -> DataFrame:
    """One row per rejected request id with the first reason that applies.

    Reasons are computed map-side and only narrow rows are shuffled to drop
    repeated landings of one request id.  The filter on the reason comes after
    that aggregation on purpose: placed before it, the optimizer would push
    it below the projections and inline the parse into the filter condition
    once per reference.
    """
    facts = assess(raw).select(*REJECT_COLUMNS)
    return facts.dropDuplicates(["request_id"]).where(F.col("reason").isNotNull())


def accepted(assessed: DataFrame) -> DataFrame:
    """Assessed rows that pass every check."""
    return assessed.where(F.col("reason").isNull())
