"""Forecast, observation and rain-gauge request plans.

A request row holds the provider, the path relative to the provider's base
URL, the query parameters as text and the *name* of the authentication
scheme.  Credentials are resolved only inside the fetch tasks, so they never
appear in a plan or a stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.operators.forecasts import FORECAST_SOURCES
from isobar.sources.catalog import station_catalog

TIMESTEPS = ["hourly", "daily"]

# Base URLs of the providers; request paths are relative to these.
BASE_URLS = {
    "MetOffice": "https://data.hub.api.metoffice.gov.uk/sitespecific/v0/point/",
    "OpenMeteo-ECMWF": "https://api.open-meteo.com/v1/forecast",
    "OpenMeteo-GFSHRRR": "https://api.open-meteo.com/v1/forecast",
    "AccuWeather": "https://dataservice.accuweather.com/forecasts/v1/",
    "MetOffice-observation": "https://data.hub.api.metoffice.gov.uk/observation-land/1/",
    "DEFRA": "https://environment.data.gov.uk/flood-monitoring/id/stations/",
    "NRW": "https://api.naturalresources.wales/rivers-and-seas/v1/api/StationData/historical",
    "SEPA": "https://www2.sepa.org.uk/rainfall/api/Hourly/",
}

# Open-Meteo model names and the variables asked for per timestep, with the
# number of forecast days.
OPENMETEO_MODELS = {"OpenMeteo-ECMWF": "ecmwf_ifs", "OpenMeteo-GFSHRRR": "gfs_seamless"}
OPENMETEO_VARIABLES = {
    "hourly": ("temperature_2m,precipitation_probability,rain,wind_speed_10m,"
               "wind_direction_10m", "2"),
    "daily": ("temperature_2m_max,temperature_2m_min,precipitation_probability_max,"
              "rain_sum,wind_speed_10m_max,wind_direction_10m_dominant", "14"),
}
# AccuWeather horizons per timestep.
ACCUWEATHER_PATHS = {"hourly": "hourly/12hour/", "daily": "daily/5day/"}
AUTH = {"MetOffice": "apikey", "AccuWeather": "bearer",
        "OpenMeteo-ECMWF": "none", "OpenMeteo-GFSHRRR": "none"}
NRW_RAINFALL_PARAMETER = "10100"


def _map(pairs: dict[str, Column | str]) -> Column:
    items = []
    for key, value in pairs.items():
        items += [F.lit(key), value if isinstance(value, Column) else F.lit(value)]
    return F.create_map(*items)


def _empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


def _forecast_request(source: str, kind: str) -> tuple[Column, Column]:
    lat, lon = F.col("latitude"), F.col("longitude")
    if kind not in TIMESTEPS:
        raise ValueError(f"invalid timestep {kind!r}: must be 'hourly' or 'daily'")
    if source == "MetOffice":
        return F.lit(kind), _map({"excludeParameterMetadata": "True",
                                  "includeLocationName": "True",
                                  "latitude": lat, "longitude": lon})
    if source == "AccuWeather":
        return (F.concat(F.lit(ACCUWEATHER_PATHS[kind]), F.col("locationkey")),
                _map({"details": "true", "metric": "true"}))
    if source in OPENMETEO_MODELS:
        variables, days = OPENMETEO_VARIABLES[kind]
        return F.lit(""), _map({"latitude": lat, "longitude": lon,
                                "models": OPENMETEO_MODELS[source],
                                kind: variables, "forecast_days": days})
    raise ValueError(f"unknown forecast source {source!r}")


def forecast_request_plan(sites: DataFrame, sources=None, timesteps=None) -> DataFrame:
    """Every place times every (model, timestep): path, parameters and auth.

    The expansion is a narrow ``explode`` of a fixed list, so the catalogue is
    never shuffled or joined.
    """
    sources = list(sources or FORECAST_SOURCES)
    timesteps = list(timesteps or TIMESTEPS)
    specs = []
    for source in sources:
        for kind in timesteps:
            path, params = _forecast_request(source, kind)
            specs.append(F.struct(F.lit(source).alias("source"), F.lit(kind).alias("kind"),
                                  path.alias("path"), params.alias("params"),
                                  F.lit(AUTH[source]).alias("auth")))
    return (sites.select("city", F.explode(F.array(*specs)).alias("r"))
            .select("city", "r.source", "r.kind", "r.path", "r.params", "r.auth"))


def observation_request_plan(sites: DataFrame) -> DataFrame:
    """One observation request per place plus one gauge request per routed id."""
    observations = sites.select(
        "city", F.lit("MetOffice").alias("source"), F.lit("observation").alias("kind"),
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("station"),
        F.col("geohash").alias("path"), _empty_map().alias("params"),
        F.lit("apikey").alias("auth"))
    gauges = station_catalog(sites)
    net, station = F.col("network"), F.col("station")
    gauge_rows = gauges.select(
        "city", net.alias("source"), F.lit("gauge").alias("kind"), "pos", "station",
        F.when(net == "DEFRA", F.concat(station, F.lit("/readings")))
         .when(net == "NRW", F.lit(""))
         .otherwise(station).alias("path"),
        F.when(net == "NRW", _map({"location": station, "parameter": NRW_RAINFALL_PARAMETER}))
         .when(net == "SEPA", _map({"all": "true"}))
         .otherwise(_empty_map()).alias("params"),
        F.when(net == "NRW", F.lit("subscription")).otherwise(F.lit("none")).alias("auth"))
    return observations.unionByName(gauge_rows)
