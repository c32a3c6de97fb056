"""isobar: weather forecast and observation processing on Spark.

Raw provider responses (forecasts from four models, point observations and
rain-gauge readings) land in a ``raw_payloads`` table.  Everything after the
fetch is a DataFrame transformation: payloads are checked and set aside when
malformed, normalised into typed hourly, daily and observation rows, appended
to stored tables with replay-safe ids, expired by retention and back-filled
with rain totals.  Reports over the stored tables score forecasts against
observations.
"""

__all__ = ["session"]
