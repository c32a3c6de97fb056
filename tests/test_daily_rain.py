"""Observed wet and dry days and the daily rain Brier score on hand-built rows."""

from datetime import date, datetime

import pytest

from isobar.operators import verification
from isobar.schemas import DAILY_FORECAST, OBSERVATIONS

D1, D2, D3 = date(2025, 6, 10), date(2025, 6, 11), date(2025, 6, 12)


def _obs_rows(day, hours, rain, city="Alpha"):
    return [(i, day, f"{h:02d}:00:00", city, None, None, None, None, None, rain)
            for i, h in enumerate(hours)]


def test_wet_dry_and_unknown_days(spark):
    rows = (_obs_rows(D1, range(24), 0.0)                      # dry: 24 zero hours
            + _obs_rows(D2, range(20), 0.0) + _obs_rows(D2, [5], 0.4)  # wet: one rainy hour
            + _obs_rows(D3, range(10), 0.2)                    # too few hours: no state, though wet
            + _obs_rows(D3, range(10, 24), None))              # NULL rain does not count
    obs = spark.createDataFrame(rows, OBSERVATIONS)
    got = {(r["Date"], r["o"]) for r in verification.observed_wet_days(obs).collect()}
    assert got == {(D1, 0), (D2, 1)}


def test_brier_by_lead_day(spark):
    obs = spark.createDataFrame(_obs_rows(D1, range(24), 0.0) + _obs_rows(D2, range(20), 0.4),
                                OBSERVATIONS)
    daily = spark.createDataFrame([
        (1, D1, "Alpha", "MetOffice", datetime(2025, 6, 10, 6), None, None, None, None, 20.0, None),
        (2, D2, "Alpha", "MetOffice", datetime(2025, 6, 10, 6), None, None, None, None, 60.0, None),
        (3, D2, "Alpha", "MetOffice", datetime(2025, 6, 11, 6), None, None, None, None, None, None),
        (4, D1, "Alpha", "MetOffice", datetime(2025, 5, 20, 6), None, None, None, None, 50.0, None),
    ], DAILY_FORECAST)
    rows = {r["lead_days"]: r.asDict() for r in verification.daily_rain_brier(daily, obs).collect()}
    assert set(rows) == {0, 1}          # lead 21 is beyond the horizon; NULL probability skipped
    assert rows[0]["n"] == 1 and rows[0]["brier"] == pytest.approx(0.04)
    assert rows[1]["brier"] == pytest.approx(0.16) and rows[1]["base_rate"] == 1.0
