"""Catalogue station audit on a hand-built catalogue with doubled and dead ids."""

from isobar.operators import audits
from isobar.schemas import CITY_SITES
from isobar.sources import catalog
from tests.fixtures import frame, row

# Made-up places and gauge ids.
SITES = [
    ("Alpha", "51.5", "-0.1", "k1", "England", ["0101", "0202", "0101", "0202_"], "gcpvj0"),
    ("Beta", "52.4", "-4.0", "k2", "Wales", ["77_"], "gcmq11"),
    ("Gamma", "54.6", "-5.9", "k3", "Northern Ireland", ["9999"], "gcey94"),
]
DEFRA = {"items": [{"dateTime": "2025-06-01T12:00:00Z", "value": 0.2}]}


def test_listing_and_outcomes(spark):
    sites = spark.createDataFrame(SITES, CITY_SITES)
    raw = frame(spark, [
        row("g1", "DEFRA", "gauge", DEFRA, station="0101"),
        row("g1", "DEFRA", "gauge", DEFRA, station="0101"),      # a second landing
        row("g2", "DEFRA", "gauge", None, station="0202_", status=404),
        row("g3", "DEFRA", "gauge", DEFRA, station="0303"),      # no longer listed
        row("g4", "NRW", "gauge", None, city="Beta", station="77_", status=None),
    ])
    out = audits.catalogue_station_audit(catalog.station_catalog(sites), raw)
    got = {(r["city"], r["station"]): r.asDict() for r in out.collect()}
    assert set(got) == {("Alpha", "0101"), ("Alpha", "0202"), ("Alpha", "0202_"),
                        ("Alpha", "0303"), ("Beta", "77_")}
    a = got[("Alpha", "0101")]
    assert (a["times_listed"], a["first_pos"], a["requests"], a["failed"], a["usable"],
            a["usable_share"]) == (2, 0, 1, 0, 1, 1.0)
    dead = got[("Alpha", "0202_")]
    assert dead["dead_suffix"] and dead["base_listed"] and dead["failed"] == 1
    unused = got[("Alpha", "0202")]
    assert unused["requests"] == 0 and unused["usable_share"] is None
    assert not unused["dead_suffix"] and not unused["base_listed"]
    gone = got[("Alpha", "0303")]
    assert gone["times_listed"] == 0 and gone["first_pos"] is None and gone["usable"] == 1
    beta = got[("Beta", "77_")]
    assert beta["dead_suffix"] and not beta["base_listed"] and beta["failed"] == 1
