"""Continuous ingest of landed payloads with ``foreachBatch``.

Files of ``raw_payloads`` rows arrive in a landing folder in any order and
batch size.  Every batch function is idempotent, so replaying a batch after a
restart (Spark's at-least-once delivery to ``foreachBatch``) changes nothing:

* forecasts and rejects: exactly-once appends keyed by the record
  (``TableStore.append_new``);
* city observations: per-request facts are appended once; then the rows of
  every (city, run) the batch touched are recomputed from all facts so far
  and merged into ``observations``, so a gauge landing hours after its
  observation still counts;
* the fetch report: per-request facts once, then the report rows of every
  run day the batch touched are recomputed and replace that day's.

No streaming state or watermark is needed: the facts tables are the state,
and a run's late rows can arrive any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from isobar import ingest
from isobar.operators import audits, observations, payloads
from isobar.schemas import RAW_PAYLOADS, STORED_OBSERVATIONS
from isobar.sources.store import PART, TableStore

OBSERVATION_KEY = ["city", "run_ts"]

OBSERVATION_FACTS = T.StructType([
    T.StructField("request_id", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()), T.StructField("Date", T.DateType()),
    T.StructField("Time", T.StringType()), T.StructField("Temperature", T.DoubleType()),
    T.StructField("WindSpeed", T.DoubleType()), T.StructField("WindDirection", T.StringType()),
])
GAUGE_FACTS = T.StructType([
    T.StructField("request_id", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()), T.StructField("max_rain", T.DoubleType()),
    T.StructField("min_rain", T.DoubleType()), T.StructField("mean_rain", T.DoubleType()),
])
REQUEST_FACTS = T.StructType([
    T.StructField("request_id", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("run_date", T.DateType()),
    T.StructField("status", T.IntegerType()), T.StructField("attempts", T.IntegerType()),
    T.StructField("accepted", T.BooleanType()),
])
FETCH_HEALTH = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("run_date", T.DateType()), T.StructField("requests", T.LongType()),
    T.StructField("ok", T.LongType()), T.StructField("http_errors", T.LongType()),
    T.StructField("transport_errors", T.LongType()), T.StructField("retried", T.LongType()),
    T.StructField("mean_attempts", T.DoubleType()), T.StructField("accepted", T.LongType()),
])


def landing_stream(spark: SparkSession, landing: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed payload rows from Parquet files in ``landing``."""
    reader = spark.readStream.schema(RAW_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def start_batches(stream: DataFrame, batch_fn, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def forecast_batch(store: TableStore, kind: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        ingest.ingest_forecasts(store, batch, kind)
    return run


def quarantine_batch(store: TableStore):
    def run(batch: DataFrame, batch_id: int) -> None:
        ingest.write_rejects(store, batch)
    return run


def _touched_days(rows: DataFrame, col: str) -> list:
    # Run days a batch touches: bounded by the landing lag, not the batch size.
    return [r[0] for r in rows.select(F.to_date(col)).distinct().collect()]


def declare_observation_tables(store: TableStore) -> None:
    store.declare("observation_facts", OBSERVATION_FACTS)
    store.declare("gauge_facts", GAUGE_FACTS)
    store.declare("observations", STORED_OBSERVATIONS)
    store.declare("rejects", ingest.REJECTS)


def observation_batch(store: TableStore):
    def run(batch: DataFrame, batch_id: int) -> None:
        landed = batch.where(F.col("kind").isin("observation", "gauge")).persist()
        try:
            ingest.write_rejects(store, landed)
            obs = observations.latest_observation(landed).withColumn(PART, F.to_date("run_ts"))
            store.append_new("observation_facts", obs.select(*OBSERVATION_FACTS.fieldNames(), PART),
                             ["request_id"])
            gauges = observations.station_run_stats(landed).withColumn(PART, F.to_date("run_ts"))
            store.append_new("gauge_facts", gauges.select(*GAUGE_FACTS.fieldNames(), PART),
                             ["request_id"])
            days = _touched_days(landed, "run_ts")
            if not days:
                return
            keys = landed.select(*OBSERVATION_KEY).distinct()
            facts_obs = store.read("observation_facts", days) \
                .join(keys, OBSERVATION_KEY, "left_semi")
            facts_gauge = store.read("gauge_facts", days) \
                .join(keys, OBSERVATION_KEY, "left_semi")
            rows = observations.join_rainfall(facts_obs, facts_gauge)
            store.merge("observations", ingest.observation_store_rows(rows), ["request_id"])
        finally:
            landed.unpersist()
    return run


def fetch_health_batch(store: TableStore):
    def run(batch: DataFrame, batch_id: int) -> None:
        facts = payloads.assess(batch).select(
            "request_id", "source", "kind", F.to_date("run_ts").alias("run_date"), "status",
            "attempts", F.col("reason").isNull().alias("accepted")) \
            .dropDuplicates(["request_id"]).withColumn(PART, F.col("run_date"))
        store.append_new("request_facts", facts, ["request_id"])
        days = [r[0] for r in batch.select(F.to_date("run_ts")).distinct().collect()]
        if not days:
            return
        once = store.read("request_facts", days)
        report = audits.fetch_health_from_facts(once).withColumn(PART, F.col("run_date"))
        store.rewrite_parts("fetch_health", report, days)
    return run


def start_forecast_ingest(spark, landing, store_root, checkpoint, kind, *,
                          max_files_per_trigger=None, available_now=True,
                          processing_time=None) -> StreamingQuery:
    """Stream accepted forecast records of one timestep into the stored table."""
    store = TableStore(spark, store_root)
    store.declare(ingest.TABLES[kind], ingest.SCHEMAS[kind])
    store.declare("rejects", ingest.REJECTS)
    stream = landing_stream(spark, landing, max_files_per_trigger) \
        .where(F.col("kind") == kind)
    return start_batches(stream, forecast_batch(store, kind), checkpoint, available_now, processing_time)


def start_quarantine(spark, landing, store_root, checkpoint, *, max_files_per_trigger=None,
                     available_now=True, processing_time=None) -> StreamingQuery:
    """Stream rejected payloads, with their reason, into the reject table."""
    store = TableStore(spark, store_root)
    store.declare("rejects", ingest.REJECTS)
    stream = landing_stream(spark, landing, max_files_per_trigger)
    return start_batches(stream, quarantine_batch(store), checkpoint, available_now, processing_time)


def start_observation_ingest(spark, landing, store_root, checkpoint, *,
                             max_files_per_trigger=None, available_now=True,
                             processing_time=None) -> StreamingQuery:
    """Stream city observation rows, corrected as late gauges land."""
    store = TableStore(spark, store_root)
    declare_observation_tables(store)
    stream = landing_stream(spark, landing, max_files_per_trigger)
    return start_batches(stream, observation_batch(store), checkpoint, available_now, processing_time)


def start_fetch_health(spark, landing, store_root, checkpoint, *, max_files_per_trigger=None,
                       available_now=True, processing_time=None) -> StreamingQuery:
    """Keep the daily fetch report current as payloads land."""
    store = TableStore(spark, store_root)
    store.declare("request_facts", T.StructType(list(REQUEST_FACTS.fields)))
    store.declare("fetch_health", FETCH_HEALTH)
    stream = landing_stream(spark, landing, max_files_per_trigger)
    return start_batches(stream, fetch_health_batch(store), checkpoint, available_now, processing_time)


def city_observation_table(store: TableStore) -> DataFrame:
    """The stored observations with their run's rainfall."""
    return store.read("observations").select(*observations.CITY_OBSERVATION_COLUMNS)


def fetch_health_table(store: TableStore) -> DataFrame:
    """The stream's fetch report."""
    return store.read("fetch_health").drop(PART)
