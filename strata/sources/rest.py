"""Fetching the catalogue REST API into a response log.

* ``ListingSource`` is a Python data source (``format("catalog_listing")``).
  The driver asks once for the listing's ``count``; the offset range is then
  split into pages, and executors fetch the pages in parallel.  One row per
  listed resource (``name, url``).
* ``fetch_details`` enriches each row of a frame with the document at its URL.
  It runs in ``mapInPandas`` on at most ``workers`` partitions, throttles every
  attempt, retries failures and emits one row per attempt in the response-log
  layout, so the log can be stored and parsed by ``plans.extract``.

The overall request rate is at most ``workers / delay`` per second; keep one
fetch job running at a time.  Task retries and speculative tasks repeat
requests, so speculation should stay off for fetch jobs.

Transports are looked up by name so that executors can build them: ``http``
(standard library), or ``<module>:<class>:<argument>`` for one of your own,
whose ``get(url)`` returns status, body and error.
"""

from __future__ import annotations

import http.client
import importlib
import json
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from strata.session import new_run_dir

RESPONSE_FIELDS = "requested_at timestamp, attempt int, status int, body string, error string"


class HttpTransport:
    """GET over HTTP(S) with a timeout; returns (status, body, error)."""

    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout

    def get(self, url: str) -> tuple[int | None, str | None, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace"), f"HTTP {err.code}"
        except (OSError, http.client.HTTPException) as err:  # timeouts and dropped connections
            return None, None, f"read timeout: {err}"


def make_transport(spec: str):
    if spec == "http":
        return HttpTransport()
    module, _, rest = spec.partition(":")
    name, _, argument = rest.partition(":")
    if not name:
        raise ValueError(f"unknown transport {spec!r}")
    return getattr(importlib.import_module(module), name)(argument)


def is_json(body: str | None) -> bool:
    try:
        json.loads(body or "")
    except (ValueError, RecursionError):
        return False
    return True


def fetch_with_retry(transport, url: str, attempts: int, delay: float) -> list[tuple]:
    """Attempts for one URL until a 200 with whole JSON or a 404, at most ``attempts``.

    Every attempt is throttled by ``delay`` so that failures do not speed the
    loop up.  Returns one (requested_at, attempt, status, body, error) per try.
    """
    out = []
    for attempt in range(1, attempts + 1):
        status, body, error = transport.get(url)
        out.append((pd.Timestamp.now(tz="UTC"), attempt, status, body, error))
        if delay:
            time.sleep(delay)
        if status == 404 or status == 200 and is_json(body):
            break
    return out


# ---------------------------------------------------------------- listing source


class _PageRange(InputPartition):
    def __init__(self, offsets: list[int]):
        self.offsets = offsets


class ListingReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.page_size = int(options.get("pageSize", "1000"))
        self.max_pages = int(options.get("maxParallelPages", "2"))
        self.transport = options.get("transport", "http")
        self.attempts = int(options.get("attempts", "3"))
        self.delay = float(options.get("delay", "0.2"))

    def _page_url(self, offset: int, limit: int) -> str:
        return f"{self.url}?offset={offset}&limit={limit}"

    def partitions(self) -> list[InputPartition]:
        tries = fetch_with_retry(make_transport(self.transport), self._page_url(0, 1), self.attempts, self.delay)
        status, body = tries[-1][2], tries[-1][3]
        if status != 200 or not is_json(body):
            raise RuntimeError(f"listing {self.url} failed with status {status}")
        count = int(json.loads(body)["count"])
        offsets = list(range(0, count, self.page_size))
        return [_PageRange(offsets[i :: self.max_pages]) for i in range(min(self.max_pages, len(offsets)))] or [_PageRange([])]

    def read(self, partition: _PageRange) -> Iterator[tuple]:
        transport = make_transport(self.transport)
        for offset in partition.offsets:
            url = self._page_url(offset, self.page_size)
            last = fetch_with_retry(transport, url, self.attempts, self.delay)[-1]
            if last[2] != 200 or not is_json(last[3]):
                raise RuntimeError(f"listing page {url} failed with status {last[2]}")
            for result in json.loads(last[3]).get("results", []):
                yield result.get("name"), result.get("url")


class ListingSource(DataSource):
    """``spark.read.format("catalog_listing").option("url", ...)``: name, url."""

    @classmethod
    def name(cls) -> str:
        return "catalog_listing"

    def schema(self) -> str:
        return "name string, url string"

    def reader(self, schema) -> DataSourceReader:
        return ListingReader(self.options)


def register_sources(spark: SparkSession) -> None:
    spark.dataSource.register(ListingSource)


def list_scan(spark: SparkSession, url: str, transport: str = "http", page_size: int = 1000, **options) -> DataFrame:
    """All resources of one listing endpoint as (name, url)."""
    register_sources(spark)
    reader = spark.read.format("catalog_listing").option("url", url).option("pageSize", str(page_size))
    reader = reader.option("transport", transport)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


# ---------------------------------------------------------------- detail fetch


def fetch_details(
    df: DataFrame,
    url_col: str,
    transport: str = "http",
    attempts: int = 3,
    delay: float = 0.2,
    workers: int = 2,
) -> DataFrame:
    """One row per attempt for the URL of every input row: the input columns
    plus ``requested_at, attempt, status, body, error``.

    URLs are made distinct first, and the attempts are stored before anything
    reads them, so each document is fetched once however often the result is used.
    """
    urls = df.select(url_col).filter(F.col(url_col).isNotNull()).distinct().repartition(workers)
    out_schema = f"`{url_col}` string, {RESPONSE_FIELDS}"

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = make_transport(transport)
        for batch in batches:
            rows = []
            for url in batch[url_col]:
                for t in fetch_with_retry(client, url, attempts, delay):
                    rows.append((url, *t))
            yield pd.DataFrame(rows, columns=[url_col, "requested_at", "attempt", "status", "body", "error"]).astype(
                {"attempt": "int32", "status": "Int32"}
            )

    path = new_run_dir(df.sparkSession, "fetched")
    urls.mapInPandas(fetch, out_schema).write.parquet(path)
    return df.join(df.sparkSession.read.schema(out_schema).parquet(path), url_col)


def as_response_log(fetched: DataFrame, url_col: str, endpoint: str | Column, kind: str = "detail", last_id: int = -1) -> DataFrame:
    """Give fetched attempts the response-log columns, with unique ids above ``last_id``."""
    return fetched.select(
        (F.monotonically_increasing_id() + last_id + 1).alias("response_id"),
        (endpoint if isinstance(endpoint, Column) else F.lit(endpoint)).alias("endpoint"),
        F.lit(kind).alias("kind"),
        F.col(url_col).alias("request_url"),
        "requested_at",
        "attempt",
        "status",
        "body",
        "error",
    )
