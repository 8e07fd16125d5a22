"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import datetime
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]

STAGING_TABLES = (
    "api_responses",
    "landed_lines",
    "archive_lines",
    "staging_changes",
    "stg_catalog_names",
    "stg_item_categories",
    "stg_item_tags",
    "stg_item_metrics",
    "stg_cohort_families",
    "stg_item_families",
)


def sf_dir(name: str) -> str:
    """Folder of one scale factor (``sf0.01``) or of the odd-rows copy (``odd``)."""
    return os.path.join(DATA_DIR, name)


def folders(*names: str) -> list[str]:
    """The named folders that exist (the odd-rows copy may be absent)."""
    return [n for n in names if os.path.isdir(sf_dir(n))]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="strata-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("strata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    """Run ``sql`` on DuckDB with each source table registered under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STAGING_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, expected_rows) -> None:
    got = as_multiset(tuple(r) for r in spark_df.collect())
    want = as_multiset(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
