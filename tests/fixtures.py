"""Hand-written landed payloads for the tests.

All bodies, ids and values here are made up for the tests; field names follow
what each provider's parser reads.
"""

from __future__ import annotations

import json
from datetime import datetime

from isobar.schemas import RAW_PAYLOADS

RUN = datetime(2025, 6, 1, 13, 1, 7)
LANDED = datetime(2025, 6, 1, 13, 2, 0)


def row(request_id, source, kind, body, *, city="Alpha", station=None, status=200,
        attempts=1, run_ts=RUN, landed_at=LANDED, error=None):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (request_id, run_ts, landed_at, city, source, kind, station, status, attempts,
            text, error)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_PAYLOADS)


ACCU_HOURLY = [
    {"DateTime": "2025-06-01T00:00:00+01:00", "Temperature": {"Value": 12.5},
     "Wind": {"Speed": {"Value": 9.25}, "Direction": {"Degrees": 225}},
     "RainProbability": 40, "Rain": {"Value": 0.5}},
    {"DateTime": "2025-06-01T01:00:00+01:00", "Temperature": {"Value": 12},
     "Wind": {"Speed": {"Value": 7.5}}, "RainProbability": 0, "Rain": {"Value": 0}},
]
ACCU_DAILY = {"DailyForecasts": [
    {"Date": "2025-06-01T07:00:00+01:00",
     "Temperature": {"Minimum": {"Value": 9}, "Maximum": {"Value": 18.5}},
     "Day": {"Wind": {"Speed": {"Value": 14}, "Direction": {"Degrees": 270}},
             "RainProbability": 25, "Rain": {"Value": 1.25}},
     "Night": {"RainProbability": 90, "Rain": {"Value": 8}}}]}
OM_HOURLY = {"hourly": {"time": ["2025-06-01T23:00", "2025-06-02T00:00"],
                        "temperature_2m": [11.5, 11], "precipitation_probability": [10, None],
                        "rain": [0, 0.25], "wind_speed_10m": [8, 8.5],
                        "wind_direction_10m": [350, 5]}}
OM_DAILY = {"daily": {"time": ["2025-06-01"], "temperature_2m_max": [19],
                      "temperature_2m_min": [8.5], "precipitation_probability_max": [60],
                      "rain_sum": [2.5], "wind_speed_10m_max": [21],
                      "wind_direction_10m_dominant": [240]}}
MO_HOURLY = {"features": [
    {"properties": {"timeSeries": [
        {"time": "2025-06-01T13:00Z", "screenTemperature": 16.25, "windSpeed10m": 4.5,
         "windDirectionFrom10m": 200, "totalPrecipAmount": 0.75, "probOfPrecipitation": 55},
        {"time": "2025-06-01T14:00Z", "screenTemperature": 17, "windSpeed10m": 5,
         "windDirectionFrom10m": 210, "probOfPrecipitation": 5}]}},
    {"properties": {"timeSeries": [{"time": "2025-06-01T13:00Z", "screenTemperature": 99}]}}]}
MO_DAILY = {"features": [{"properties": {"timeSeries": [
    {"time": "2025-05-31T00:00Z", "dayMaxScreenTemperature": 17, "nightMinScreenTemperature": 7,
     "midday10MWindSpeed": 3, "midday10MWindDirection": 180,
     "nightProbabilityOfPrecipitation": 30},
    {"time": "2025-06-01T00:00Z", "dayMaxScreenTemperature": 18, "nightMinScreenTemperature": 9,
     "midday10MWindSpeed": 4, "midday10MWindDirection": 190,
     "dayProbabilityOfPrecipitation": 70, "nightProbabilityOfPrecipitation": 20}]}}]}
OBSERVATION = [
    {"datetime": "2025-06-01T13:00:00Z", "temperature": 16, "wind_speed": 4, "wind_direction": "W"},
    {"datetime": "2025-06-01T12:00:00Z", "temperature": 15.5, "wind_speed": 3.5,
     "wind_direction": "SSW"}]
DEFRA = {"items": [{"value": 9}, {"value": 0}, {"value": 0.5}, {"value": 1}, {"value": 0.5}]}
NRW = {"parameterReadings": [{"value": 2}, {"value": 3}]}
SEPA = [{"Value": "n/a"}, {"Value": "0.25"}, {"Value": "0"}, {"Value": "0.75"}, {"Value": "1"}]
