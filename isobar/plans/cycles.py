"""Hourly cycles in order over one store, each starting from the tables that the last one stored.

Two jobs need that: a replay of past maintenance, and catching up on runs that were missed.  A cycle
writes only the partitions it changes: retention the cut-off's hour and those before it, the back-fill the
issue dates that forecast yesterday.  The day that a cut-off enters is split into hours once, so that the
cycles after it need not write the rest of that day again.  Row counts come from the writes themselves, so no
cycle reads a table only to count it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from isobar import ingest
from isobar.functions import hour_floor
from isobar.functions.literals import day, ntz
from isobar.operators import forecasts, maintenance, observations, payloads
from isobar.plans.hourly_run import PARTITION_OF
from isobar.session import scratch_path
from isobar.sources.store import PART, TableStore, by_hour

TABLES = ["observations", "hourly_forecast", "daily_forecast"]
RETAIN = {"observations": maintenance.retain_observations, "hourly_forecast": maintenance.retain_hourly,
          "daily_forecast": maintenance.retain_daily}
#: Cycles after which the small files that they appended are gathered.
COMPACT_EVERY = 24


def local_hours(start: datetime, end: datetime, zone: str = "Europe/London") -> list[datetime]:
    """Every hour from ``start`` to ``end`` on a local clock: an hour that a clock change repeats comes twice."""
    tz = ZoneInfo(zone)
    at, last = (t.replace(tzinfo=tz, fold=fold).astimezone(timezone.utc) for t, fold in ((start, 0), (end, 1)))
    times = []
    while at <= last:
        times.append(at.astimezone(tz).replace(tzinfo=None))
        at += timedelta(hours=1)
    return times


def _counted(rows: DataFrame, **conditions) -> tuple[DataFrame, Observation]:
    """``rows`` with counts that are taken while they are written."""
    seen = Observation()
    return rows.observe(seen, *[F.count(c).alias(name) for name, c in conditions.items()]), seen


def _start(part: date | datetime) -> datetime:
    return part if isinstance(part, datetime) else datetime(part.year, part.month, part.day)


def at_once(work) -> dict:
    """``work(table)`` for the three tables, whose small jobs need not wait for each other."""
    with ThreadPoolExecutor(len(TABLES)) as pool:
        return dict(zip(TABLES, pool.map(work, TABLES)))


class Cycles:
    """Maintenance over a store whose row counts are kept up to date."""

    def __init__(self, store: TableStore):
        self.store, self.done = store, 0
        self.grown: dict[str, list[tuple[date, date]]] = {name: [] for name in TABLES}
        self.rows = {name: store.read(name).count() for name in TABLES}

    def retain(self, as_of: datetime) -> None:
        """Delete what has expired from the three tables."""
        at_once(lambda name: self._retain(name, as_of))

    def _retain(self, name: str, as_of: datetime) -> None:
        cutoff = as_of - timedelta(days=maintenance.RETENTION_DAYS[name])
        stored = self.store.parts(name, hours=True)
        if name != "observations" and cutoff.date() in stored:  # observations expire by whole days
            self._split(name, cutoff.date())
            stored = self.store.parts(name, hours=True)
        parts = [p for p in stored if p and _start(p) < cutoff]
        if parts:
            before, all_rows = _counted(self.store.read(name, parts), n=F.lit(1))
            after, kept = _counted(RETAIN[name](before, as_of), n=F.lit(1))
            if name != "observations":
                after = by_hour(after, PARTITION_OF[name])
            self.store.rewrite_parts(name, after, parts)
            self.rows[name] += kept.get.get("n", 0) - all_rows.get.get("n", 0)

    def _split(self, name: str, day: date) -> None:
        """Lay a day out by hour, so that its rows can expire without the rest being written again."""
        rows = self.store.read(name, [day]).hint("rebalance", PARTITION_OF[name])
        self.store.rewrite_parts(name, by_hour(rows, PARTITION_OF[name]), [day])

    def append(self, name: str, rows: DataFrame) -> int:
        """Add rows to a table; how many there were."""
        seen = Observation()
        self.store.append(name, rows.observe(seen, F.count(F.lit(1)).alias("n"), F.min(PART).alias("first"),
                                             F.max(PART).alias("last")))
        if seen.get["first"]:
            self.grown[name].append((seen.get["first"], seen.get["last"]))
        self.rows[name] += seen.get["n"]
        return seen.get["n"]

    def backfill(self, as_of: datetime) -> tuple[int, float | None]:
        """In the 01 hour, set yesterday's daily rain to the all-city total: rows set, and the total."""
        if as_of.hour != maintenance.BACKFILL_HOUR:
            return 0, None
        hourly, daily = self.store.read("hourly_forecast"), self.store.read("daily_forecast")
        total = maintenance.yesterday_rain_total(hourly, as_of)
        yesterday = F.col("Date") == day(as_of.date() - timedelta(days=1))
        # Issue dates that forecast yesterday: no more than the days that are kept.
        parts = [r[0] for r in daily.where(yesterday).select(PART).distinct().collect()]
        if parts:
            rows = maintenance.rain_backfill(self.store.read("daily_forecast", parts), hourly, as_of)
            rows, seen = _counted(rows.hint("rebalance", PARTITION_OF["daily_forecast"]), n=F.when(yesterday, 1))
            self.store.rewrite_parts("daily_forecast", rows, parts)
        return (seen.get["n"] if parts else 0), total.first()["total"]

    def maintain(self, as_of: datetime) -> tuple[int, float | None]:
        """One maintenance cycle."""
        self.retain(as_of)
        found = self.backfill(as_of)
        self.done += 1
        if self.done % COMPACT_EVERY == 0:
            at_once(self._compact)
        return found

    def _compact(self, name: str) -> None:
        spans, self.grown[name] = self.grown[name], []
        self.store.compact(name, [p for p in self.store.parts(name) if p and any(a <= p <= b for a, b in spans)])


def replay_maintenance(store: TableStore, times: list[datetime]) -> DataFrame:
    """Run a maintenance cycle at each of ``times``; one row per cycle with what each table then holds."""
    cycles, report = Cycles(store), []
    for number, as_of in enumerate(times, 1):
        backfilled, total = cycles.maintain(as_of)
        report.append((number, as_of, *(cycles.rows[t] for t in TABLES), backfilled, total))
    return store.spark.createDataFrame(
        report, "cycle int, as_of timestamp_ntz, observations_rows long, hourly_rows long, daily_rows long, "
                "backfilled_rows long, rain_total double")


def _staged(store: TableStore, rows: DataFrame, key: list[str], name: str, run_hour) -> str:
    """Rows that ``store`` does not hold yet, written in a folder for each run hour."""
    new = rows.join(store.read(name).select(*key).where(F.col(key[0]).isNotNull()), key, "left_anti")
    path = scratch_path(store.spark, f"landed-{name}")
    new.withColumn("run_hour", F.date_format(run_hour, "yyyyMMddHH").cast("int")).hint("rebalance", "run_hour") \
        .write.partitionBy("run_hour").parquet(path)
    return path


def catch_up(store: TableStore, raw: DataFrame) -> DataFrame:
    """Take every landed run in order through appending and maintenance; one row per run.

    ``store`` holds the three tables and receives the rejects.  All payloads are parsed once and their
    rows laid out by run hour; each run then moves its own into the tables as they stand and applies
    the maintenance of its hour.  An hour that a clock change repeats is one run.  Requests that were
    appended before add nothing.
    """
    store.declare("rejects", ingest.REJECTS)
    ingest.write_rejects(store, raw)
    hour = hour_floor("run_ts").alias("run_hour")
    requests = raw.select(hour, "request_id").distinct()
    rejected = payloads.quarantine_payloads(raw).groupBy(hour).agg(F.count("*").alias("rejected"))
    # One row for each run.
    runs = requests.select("run_hour").distinct().join(rejected, "run_hour", "left").orderBy("run_hour").collect()
    landed = {
        "hourly_forecast": _staged(store, ingest.forecast_store_rows(forecasts.hourly_rows(raw), "hourly"),
                                   ["request_id", "pos"], "hourly_forecast", F.col("ForecastTaken")),
        "daily_forecast": _staged(store, ingest.forecast_store_rows(forecasts.daily_rows(raw), "daily"),
                                  ["request_id", "pos"], "daily_forecast", F.col("ForecastTaken")),
        "observations": _staged(store, ingest.observation_store_rows(observations.city_observations_with_ids(raw)),
                                ["request_id"], "observations", F.col("run_ts")),
    }
    cycles, report = Cycles(store), []
    folders = {name: {r[0] for r in store.spark.read.schema("run_hour int").parquet(path).distinct().collect()}
               for name, path in landed.items()}
    for run_hour, rejects in runs:
        folder = int(run_hour.strftime("%Y%m%d%H"))

        def move(name: str) -> int:
            if folder not in folders[name]:
                return 0
            return cycles.append(name, store.spark.read.schema(store.schema(name)).parquet(f"{landed[name]}/run_hour={folder}"))

        added = at_once(move)
        _, total = cycles.maintain(run_hour + timedelta(minutes=1))
        report.append((run_hour, added["hourly_forecast"], added["daily_forecast"], added["observations"], rejects or 0,
                       *(cycles.rows[t] for t in ("hourly_forecast", "daily_forecast", "observations")), total))
    return store.spark.createDataFrame(
        report, "run_hour timestamp_ntz, hourly_added long, daily_added long, observations_added long, rejected long, "
                "hourly_total long, daily_total long, observations_total long, rain_total double")
