"""Jobs that rewrite a stored table: what is stored, its types, and a second run."""

import os
from collections import Counter

import pytest

from isobar import ingest, jobs
from isobar.operators import observations
from isobar.sources.store import TableStore
from isobar.sources.tables import read_payloads, read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("name, table", [
    ("retain_hourly", "hourly_forecast"), ("retain_daily", "daily_forecast"),
    ("retain_observations", "observations"), ("dedupe_daily_store", "daily_forecast")])
def test_rewritten_table_keeps_types_and_settles(spark, tmp_path, name, table):
    base = os.path.join(data_dir(), "sf0.001")
    given = read_table(spark, base, table)
    first = getattr(jobs, name)(spark, base)
    assert first.dtypes == given.dtypes
    assert first.inputFiles() and not set(first.inputFiles()) & set(given.inputFiles())
    for other in ("hourly_forecast", "daily_forecast", "observations"):
        rows = first if other == table else read_table(spark, base, other)
        rows.write.parquet(str(tmp_path / f"{other}.parquet"))
    again = getattr(jobs, name)(spark, str(tmp_path))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, first.collect()))


def test_observations_and_rejects_are_stored_once(spark, tmp_path):
    raw = read_payloads(spark, os.path.join(data_dir(), "sf0.001"))
    store = TableStore(spark, str(tmp_path / "store"))
    counts = []
    for _ in range(2):
        ingest.ingest_observations(store, raw)
        counts.append((store.read("observations").count(), store.read("rejects").count()))
    assert counts[0] == counts[1]
    assert counts[0][0] == observations.city_observations(raw).count() > 0
    assert set(r["kind"] for r in store.read("rejects").select("kind").distinct().collect()) \
        <= {"observation", "gauge"}
