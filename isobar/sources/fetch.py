"""Fetching planned requests from the providers into landed payload rows.

The only step that runs Python per row: each task calls the providers for
its share of the request plan, with retries for forecasts (5 attempts, 10 s
apart) and one attempt otherwise.  Only status 200 succeeds; a failed
request still lands as a row, with its last status (NULL for a transport
error), attempts and error note, so one bad provider never stops the run.
Credentials are resolved inside the task from the scheme named in the plan,
so no key reaches a plan or a stored table.  The partition count caps the
number of concurrent callers, and therefore the request rate.
"""

from __future__ import annotations

import os
import time
import urllib.error
import urllib.parse
import urllib.request
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.functions.literals import ntz
from isobar.plans.requests import BASE_URLS
from isobar.session import ship_package

ATTEMPTS = {"hourly": 5, "daily": 5, "observation": 1, "gauge": 1}
RETRY_DELAY_S = 10.0
TIMEOUT_S = 30.0

# Environment variables holding each credential, by (auth scheme, source).
CREDENTIAL_VARIABLES = {
    ("apikey", "MetOffice"): "METOFFICE_FORECAST_KEY",
    ("apikey", "MetOffice-observation"): "METOFFICE_OBS_KEY",
    ("bearer", "AccuWeather"): "ACCUWEATHER_KEY",
    ("subscription", "NRW"): "NRW_KEY",
}

LANDED = ("request_id string, run_ts timestamp_ntz, landed_at timestamp_ntz, city string, "
          "source string, kind string, station string, status int, attempts int, "
          "body string, error string")


def environment_credentials(auth: str, source: str) -> dict[str, str]:
    """Request headers for an auth scheme, read from the task's environment."""
    if auth == "none":
        return {}
    value = os.environ.get(CREDENTIAL_VARIABLES.get((auth, source), ""), "")
    if auth == "apikey":
        return {"accept": "application/json", "apikey": value}
    if auth == "bearer":
        return {"Authorization": f"Bearer {value}"}
    if auth == "subscription":
        return {"Cache-Control": "no-cache", "Ocp-Apim-Subscription-Key": value}
    raise ValueError(f"unknown auth scheme {auth!r}")


def http_transport(timeout_s: float = TIMEOUT_S):
    """A transport doing one HTTPS GET; returns (status, body)."""
    def call(request: dict) -> tuple[int | None, str | None]:
        query = urllib.parse.urlencode(request.get("params") or {})
        url = request["url"] + (("?" + query) if query else "")
        req = urllib.request.Request(url, headers=request.get("headers") or {})
        try:
            with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
    return call


def request_url(source: Column, kind: Column, path: Column) -> Column:
    base = F.create_map(*[F.lit(x) for kv in BASE_URLS.items() for x in kv])
    key = F.when(kind == "observation", F.concat(source, F.lit("-observation"))).otherwise(source)
    return F.concat(F.try_element_at(base, key), path)


def request_id(run_ts: Column) -> Column:
    """Id of one fetch: hash of (run, city, source, kind, station, list position).

    A gauge that the catalogue lists twice is fetched twice, under two ids.
    """
    return F.sha2(F.concat_ws("|", run_ts.cast("string"), F.col("city"), F.col("source"),
                              F.col("kind"), F.coalesce(F.col("station"), F.lit("")),
                              F.coalesce(F.col("pos").cast("string"), F.lit(""))), 256)


def _fetcher(transport_factory, credentials, delay_s, sleep, clock):
    def run(batches):
        import pandas as pd
        transport = transport_factory()
        for requests in batches:
            out = []
            for req in requests.to_dict("records"):
                cred_source = (f"{req['source']}-observation" if req["kind"] == "observation"
                               else req["source"])
                call = dict(req, headers=credentials(req["auth"], cred_source),
                            params=dict(req.get("params") or {}))
                allowed = ATTEMPTS.get(req["kind"], 1)
                status = body = error = None
                attempts = 0
                while attempts < allowed:
                    attempts += 1
                    try:
                        status, body = transport(call)
                        error = None if status == 200 else f"status {status}"
                    except Exception as exc:
                        status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                    if status == 200:
                        break
                    if attempts < allowed:
                        sleep(delay_s)
                if status != 200 and attempts > 1:
                    error = f"{error} after {attempts} attempts"
                out.append({"request_id": req["request_id"], "run_ts": req["run_ts"],
                            "landed_at": clock(), "city": req["city"], "source": req["source"],
                            "kind": req["kind"], "station": req["station"], "status": status,
                            "attempts": attempts, "body": body, "error": error})
            frame = pd.DataFrame(out, columns=["request_id", "run_ts", "landed_at", "city",
                                               "source", "kind", "station", "status",
                                               "attempts", "body", "error"])
            frame["status"] = frame["status"].astype("Int32")
            frame["attempts"] = frame["attempts"].astype("Int32")
            yield frame
    return run


def _utc_now():
    return datetime.now(timezone.utc).replace(tzinfo=None)


def fetch_payloads(plan: DataFrame, run_ts: datetime, *, transport_factory=None,
                   credentials=environment_credentials, partitions: int = 8,
                   delay_s: float = RETRY_DELAY_S, sleep=time.sleep, clock=_utc_now,
                   extra_columns=()) -> DataFrame:
    """Fetch every request of ``plan`` once per run; one landed row per request.

    ``plan`` has the columns of the forecast and observation request plans
    (``station`` and ``pos`` may be absent for forecasts).  ``extra_columns``
    are handed to the transport with each request.
    """
    factory = transport_factory or http_transport
    cols = plan.columns
    station = F.col("station") if "station" in cols else F.lit(None).cast("string")
    pos = F.col("pos") if "pos" in cols else F.lit(None).cast("int")
    run = ntz(run_ts)
    requests = plan.select(
        "city", "source", "kind", station.alias("station"), pos.alias("pos"), "auth", "params",
        request_url(F.col("source"), F.col("kind"), F.col("path")).alias("url"),
        run.alias("run_ts"), *extra_columns)
    requests = requests.withColumn("request_id", request_id(F.col("run_ts")))
    ship_package()
    fetch = _fetcher(factory, credentials, delay_s, sleep, clock)
    return requests.repartition(partitions, "request_id").mapInPandas(fetch, LANDED)
