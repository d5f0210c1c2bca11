"""Fetching records from a REST endpoint as a partitioned Spark job.

Store ids are spread over tasks (``spark.range``) and each task sends its
requests with ``mapInPandas``; the number of partitions caps concurrency
against the API. Every response, including rate-limit replies, becomes one
row (store_number, attempt, http_status, received_at, body), so the raw
responses can be written once and parsed afterwards without calling the API
again. Only HTTP 429 is retried: at most five attempts per id, waiting 2, 4,
8, 16 and 32 seconds after successive 429 replies.
"""

from __future__ import annotations

import datetime as _dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.tables import RAW_SCHEMAS

RESPONSE_SCHEMA = RAW_SCHEMAS["store_responses"]
MAX_ATTEMPTS = 5
FIRST_WAIT_SECONDS = 2.0
RATE_LIMITED = 429
CONNECTION_FAILED = 599

# A transport sends GET url with headers and returns (status, body text).
Transport = Callable[[str, dict[str, str]], tuple[int, str]]


def http_get(url: str, headers: dict[str, str], timeout: float = 30.0) -> tuple[int, str]:
    """GET with the standard library; connection errors become status 599."""
    request = urllib.request.Request(url, headers=headers, method="GET")
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError) as err:
        return CONNECTION_FAILED, str(err)


def fetch_with_retries(
    store_number: int,
    url: str,
    headers: dict[str, str],
    transport: Transport,
    sleep: Callable[[float], None] = time.sleep,
) -> list[tuple]:
    """All attempts for one id: retry only on 429, doubling the wait. Times are UTC, so that replies to all executors sort together."""
    rows = []
    wait = FIRST_WAIT_SECONDS
    for attempt in range(1, MAX_ATTEMPTS + 1):
        status, body = transport(url, headers)
        rows.append((store_number, attempt, status, _dt.datetime.now(_dt.UTC).replace(tzinfo=None), body))
        if status != RATE_LIMITED:
            break
        sleep(wait)
        wait *= 2
    return rows


def fetch_responses(
    spark: SparkSession,
    endpoint: str,
    store_ids: DataFrame,
    headers: dict[str, str] | None = None,
    partitions: int = 8,
    transport: Transport | None = None,
    sleep: Callable[[float], None] | None = None,
) -> DataFrame:
    """One row per request for every id in ``store_ids`` (column
    ``store_number``), fetching ``<endpoint><id>`` from the executors."""
    headers = dict(headers or {})
    send = transport or http_get
    wait = sleep or time.sleep
    columns = [f.name for f in RESPONSE_SCHEMA.fields]

    def fetch_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for sid in batch["store_number"].tolist():
                rows += fetch_with_retries(int(sid), f"{endpoint}{int(sid)}", headers, send, wait)
            yield pd.DataFrame(rows, columns=columns)

    ids = store_ids.select(F.col("store_number").cast("long")).repartition(partitions)
    return ids.mapInPandas(fetch_batch, RESPONSE_SCHEMA)


def ids_to_fetch(spark: SparkSession, count: int, earlier: DataFrame | None = None) -> DataFrame:
    """Ids ``0..count-1`` that have no successful response in ``earlier``, so
    a rerun after a stop fetches only what is missing."""
    ids = spark.range(count).select(F.col("id").alias("store_number"))
    if earlier is None:
        return ids
    done = earlier.filter(F.col("http_status") == 200).select("store_number").distinct()
    return ids.join(done, "store_number", "left_anti")


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Per requested id: requests sent, last status, whether any succeeded,
    the first success time and the failure kind."""
    ok = F.col("http_status") == 200
    per_id = responses.groupBy("store_number").agg(
        F.count("*").alias("requests"),
        F.max_by("http_status", "received_at").alias("last_status"),
        F.max(ok).alias("succeeded"),
        F.min(F.when(ok, F.col("received_at"))).alias("first_success_at"),
    )
    error = (
        F.when(F.col("succeeded"), F.lit(None).cast("string"))
        .when(F.col("last_status") == RATE_LIMITED, F.lit("rate_limited"))
        .when(F.col("last_status") == 404, F.lit("not_found"))
        .otherwise(F.concat(F.lit("http_"), F.col("last_status").cast("string")))
    )
    return per_id.select(
        "store_number",
        "requests",
        F.col("last_status").cast("int").alias("last_status"),
        "succeeded",
        "first_success_at",
        error.alias("error"),
    )
