"""A scoreboard of temperature errors that follows the landing of forecasts and observations.

Either side of a pair may land first, and a later run may correct an observation, which withdraws the
errors scored against the old one.  So both sides are kept as facts by the UTC day they speak of,
appended once per record, and every batch scores the days anew that it brought facts for.  A batch that is
replayed after a restart finds its facts stored and scores the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from isobar.functions import date_time, utc_clock_time
from isobar.operators import forecasts, observations
from isobar.operators.verification import error_scores
from isobar.sources.store import PART, TableStore
from isobar.streaming.ingest import landing_stream, start_batches

FORECAST_FACTS = T.StructType([
    T.StructField("request_id", T.StringType()), T.StructField("pos", T.IntegerType()),
    T.StructField("city", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("at", T.TimestampNTZType()), T.StructField("f", T.DoubleType())])
OBSERVED_FACTS = T.StructType([
    T.StructField("request_id", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()), T.StructField("at", T.TimestampNTZType()),
    T.StructField("o", T.DoubleType())])
SCOREBOARD = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("day", T.DateType()), T.StructField("n", T.LongType()),
    T.StructField("bias", T.DoubleType()), T.StructField("mae", T.DoubleType()), T.StructField("rmse", T.DoubleType())])
TABLES = {"forecast_facts": FORECAST_FACTS, "observed_facts": OBSERVED_FACTS, "scoreboard": SCOREBOARD}


def forecast_facts(raw: DataFrame) -> DataFrame:
    """Forecast temperatures with the UTC time they hold for."""
    rows = forecasts.forecast_records(raw, "hourly", clock=utc_clock_time)
    return rows.select("request_id", "pos", "city", "model", F.col("valid_at").alias("at"), F.col("Temperature").alias("f")) \
        .where(F.col("f").isNotNull() & F.col("at").isNotNull())


def observed_facts(raw: DataFrame) -> DataFrame:
    """Observed temperatures with their time."""
    return observations.latest_observation(raw).select(
        "request_id", "city", "run_ts", date_time("Date", "Time").alias("at"), F.col("Temperature").alias("o")) \
        .where(F.col("o").isNotNull() & F.col("at").isNotNull())


def scores(forecast: DataFrame, observed: DataFrame) -> DataFrame:
    """Errors per model and UTC day.  Of several observations of one time the latest run's counts, then
    the largest request id's."""
    newest = observed.groupBy("city", "at").agg(F.max(F.struct("run_ts", "request_id", "o")).alias("w"))
    return forecast.join(newest.select("city", "at", "w.o"), ["city", "at"]) \
        .groupBy("model", F.to_date("at").alias("day")).agg(*error_scores())


def scoreboard_batch(store: TableStore):
    def run(batch: DataFrame, batch_id: int) -> None:
        days = set()
        for name, facts in (("forecast_facts", forecast_facts(batch)), ("observed_facts", observed_facts(batch))):
            facts = facts.withColumn(PART, F.to_date("at")).persist()
            try:
                # UTC days that the batch speaks of: the landing lag and two days ahead.
                days.update(r[0] for r in facts.select(PART).distinct().collect())
                store.append_new(name, facts, [c for c in ("request_id", "pos") if c in facts.columns])
            finally:
                facts.unpersist()
        if days:
            rows = scores(*(store.read(t, list(days)) for t in ("forecast_facts", "observed_facts")))
            store.rewrite_parts("scoreboard", rows.withColumn(PART, F.col("day")), list(days))
    return run


def start_scoreboard(spark, landing, store_root, checkpoint, *, max_files_per_trigger=None, available_now=True,
                     processing_time=None) -> StreamingQuery:
    """Keep the stored table ``scoreboard`` current as payloads land."""
    store = TableStore(spark, store_root)
    for name, schema in TABLES.items():
        store.declare(name, schema)
    stream = landing_stream(spark, landing, max_files_per_trigger).where(F.col("kind").isin("hourly", "observation"))
    return start_batches(stream, scoreboard_batch(store), checkpoint, available_now, processing_time)
