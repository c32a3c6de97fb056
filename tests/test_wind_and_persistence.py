"""Wind verification and persistence skill on small hand-built rows, including odd ones."""

from datetime import date, datetime

import pytest

from isobar.operators import verification

HOURLY = ("id long, Date date, Time string, city string, model string, ForecastTaken timestamp_ntz, "
          "Temperature float, WindSpeed float, WindDirection float, RainProbability float, "
          "RainVolume float")
OBS = ("id long, Date date, Time string, city string, Temperature float, WindSpeed float, "
       "WindDirection string, MaxRainfall float, MinRainfall float, AvgRainfall float")

D = date(2025, 10, 20)
T0 = datetime(2025, 10, 20, 10, 0)


def _h(i, model, speed, direction, time="12:00:00", day=D):
    return (i, day, time, "Aberfal", model, T0, None, speed, direction, None, None)


def _o(i, speed, direction, time="12:00:00"):
    return (i, D, time, "Aberfal", None, speed, direction, None, None, None)


def test_compass_and_angle_helpers(spark):
    df = spark.createDataFrame([("N",), (" nnw ",), ("SE",), ("calm",), (None,)], "d string")
    got = [r[0] for r in df.select(verification.compass_degrees("d")).collect()]
    assert got == [0.0, 337.5, 135.0, None, None]
    pairs = spark.createDataFrame([(350.0, 10.0), (10.0, 350.0), (0.0, 180.0), (720.0, 90.0)],
                                  "a double, b double")
    got = [r[0] for r in pairs.select(verification.angle_error("a", "b")).collect()]
    assert got == pytest.approx([20.0, 20.0, 180.0, 90.0])


def test_units_direction_wrap_and_repeats(spark):
    hourly = spark.createDataFrame([
        _h(1, "MetOffice", 5.0, 350.0),          # m/s, bearing across north
        # km/h: 10 m/s; 13:00 UK summer time is 12:00 UTC
        _h(2, "AccuWeather", 36.0, 90.0, time="13:00:00"),
        _h(3, "AccuWeather", 36.0, 90.0, time="13:00:00"),  # a repeated row counts as stored
        _h(4, "OpenMeteo-ECMWF", None, None),    # nothing to score
        _h(5, "MetOffice", 7.0, 0.0, time="13:00:00"),  # no observation at 13:00
        _h(6, "MetOffice", 4.0, 0.0, time=None),
    ], HOURLY)
    obs = spark.createDataFrame([
        _o(1, 4.0, "N"),
        _o(2, 6.0, "N"),      # two readings of one key: mean speed 5 m/s
        _o(3, None, "NNE"),   # a reading with only a bearing
    ], OBS)
    rows = {r["model"]: r.asDict()
            for r in verification.wind_verification(hourly, obs).collect()}
    assert set(rows) == {"MetOffice", "AccuWeather"}
    met, acc = rows["MetOffice"], rows["AccuWeather"]
    assert met["lead_hours"] == 3 and acc["lead_hours"] == 3  # issued at 09:00 UTC
    assert met["n_speed"] == 1 and met["speed_bias"] == pytest.approx(0.0)
    assert acc["n_speed"] == 2 and acc["speed_bias"] == pytest.approx(5.0)
    assert acc["speed_rmse"] == pytest.approx(5.0)
    # Observed bearing: mean of N, N and NNE unit vectors.
    import math
    s = (0 + 0 + math.sin(math.radians(22.5))) / 3
    c = (1 + 1 + math.cos(math.radians(22.5))) / 3
    o_dir = math.degrees(math.atan2(s, c))
    assert met["direction_mae"] == pytest.approx(10.0 + o_dir)
    assert acc["n_direction"] == 2 and acc["direction_mae"] == pytest.approx(90.0 - o_dir)


def test_opposite_bearings_have_no_direction(spark):
    hourly = spark.createDataFrame([_h(1, "MetOffice", 5.0, 0.0)], HOURLY)
    obs = spark.createDataFrame([_o(1, 5.0, "N"), _o(2, 5.0, "S")], OBS)
    row = verification.wind_verification(hourly, obs).collect()[0]
    assert row["n_speed"] == 1 and row["n_direction"] == 0 and row["direction_mae"] is None


def test_persistence_skill_on_hand_built_rows(spark):
    from datetime import timedelta
    hourly = spark.createDataFrame([
        (1, D, "12:00:00", "Aberfal", "MetOffice", T0, 15.0, None, None, None, None),
        (2, D, "13:00:00", "Aberfal", "MetOffice", T0, 13.0, None, None, None, None),
        # Issued at 11:00, when nothing was observed: no persistence value.
        (3, D, "12:00:00", "Aberfal", "MetOffice", T0 + timedelta(hours=1), 14.0,
         None, None, None, None),
    ], HOURLY)
    obs = spark.createDataFrame([
        (1, D, "09:00:00", "Aberfal", 10.0, None, None, None, None, None),  # issue hour in UTC
        (2, D, "12:00:00", "Aberfal", 14.0, None, None, None, None, None),
        (3, D, "13:00:00", "Aberfal", 12.0, None, None, None, None, None),
    ], OBS)
    rows = {r["lead_hours"]: r.asDict()
            for r in verification.persistence_skill(hourly, obs).collect()}
    assert set(rows) == {3, 4}
    assert rows[3]["n"] == 1 and rows[3]["mse_model"] == pytest.approx(1.0)
    assert rows[3]["mse_persistence"] == pytest.approx(16.0)
    assert rows[3]["skill"] == pytest.approx(1 - 1 / 16)
    assert rows[4]["skill"] == pytest.approx(1 - 1 / 4)


def test_local_times_move_to_utc_and_unclear_ones_are_left_out(spark):
    def row(i, model, day, time, issued):
        return (i, day, time, "Aberfal", model, issued, 10.0, None, None, None, None)

    change = date(2025, 10, 26)
    hourly = spark.createDataFrame([
        row(1, "AccuWeather", D, "14:00:00", T0),
        row(2, "MetOffice", D, "14:00:00", T0),
        row(3, "AccuWeather", change, "01:00:00", T0),      # the repeated hour
        row(4, "AccuWeather", change, "02:00:00", T0),      # winter time already
        row(5, "MetOffice", change, "12:00:00", datetime(2025, 10, 26, 1, 0)),
        row(6, "MetOffice", D, None, T0),
    ], HOURLY)
    got = {r["id"]: (str(r["Date"]), r["Time"], r["ForecastTaken"].hour)
           for r in verification.in_utc(hourly).collect()}
    assert got == {1: ("2025-10-20", "13:00:00", 9), 2: ("2025-10-20", "14:00:00", 9),
                   4: ("2025-10-26", "02:00:00", 9)}
