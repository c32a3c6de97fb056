"""The place catalogue and the rain-gauge routing that hangs off it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Country of a place, as written in the catalogue, to the gauge network that
# serves it.  The match is exact: other spellings route nowhere.
GAUGE_NETWORKS = {"England": "DEFRA", "Wales": "NRW", "Scotland": "SEPA"}

# Decimal degrees, optionally signed, with an optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


CATALOGUE_TEXTS = ["latitude", "longitude", "locationkey", "country", "geohash"]


def read_location_json(spark: SparkSession, path: str) -> DataFrame:
    """One row per place of a JSON catalogue: one object with a key for each city.

    Texts are kept as written, gauge ids in their order with repeats.  An attribute that is missing is
    NULL; others than the known ones are ignored.  The file is one object, so one task reads it.
    """
    shape = ", ".join(f"{name}: string" for name in CATALOGUE_TEXTS)
    places = spark.read.text(path, wholetext=True).select(
        F.explode(F.from_json("value", f"map<string, struct<{shape}, rainfall_stations: array<string>>>")).alias("city", "a"))
    return places.select("city", *[f"a.{name}" for name in [*CATALOGUE_TEXTS, "rainfall_stations"]])


def _degrees(text: Column) -> Column:
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(NUMBER_TEXT), trimmed.try_cast("double"))


def location_catalog(sites: DataFrame) -> DataFrame:
    """One typed row per place; coordinates parsed, text attributes verbatim."""
    return sites.select(
        "city",
        _degrees(F.col("latitude")).alias("latitude"),
        _degrees(F.col("longitude")).alias("longitude"),
        "locationkey", "country", "geohash",
        F.coalesce(F.size("rainfall_stations"), F.lit(0)).cast("int").alias("station_count"),
    )


def network_of(country: Column) -> Column:
    """The gauge network for a country text, NULL when it routes nowhere."""
    table = F.create_map(*[F.lit(x) for kv in GAUGE_NETWORKS.items() for x in kv])
    return F.try_element_at(table, country)


def station_catalog(sites: DataFrame) -> DataFrame:
    """One row per listed gauge id of a routed place, with its list position."""
    routed = sites.select("city", "rainfall_stations",
                          network_of(F.col("country")).alias("network"))
    return (routed.where(F.col("network").isNotNull())
            .select("city", "network",
                    F.posexplode("rainfall_stations").alias("pos", "station"))
            .select("city", F.col("pos").cast("int").alias("pos"), "station", "network"))
