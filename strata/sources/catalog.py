"""Catalog tables over job-owned folders, and views published by name.

A view is stored as SQL text, so every read re-plans it against the current
table.  After new partitions are written, ``refresh`` registers them and drops
cached file listings; a read then sees the new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def register_table(spark: SparkSession, name: str, path: str, schema: str | None = None, partition: str | None = None) -> None:
    """Expose the Parquet folder ``path`` as catalog table ``name``.

    The columns are taken from the files unless ``schema`` (with its
    ``partition`` column last) states them, which an empty table needs.
    """
    columns = f"({schema})" if schema else ""
    parts = f"PARTITIONED BY ({partition})" if partition else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {columns} USING parquet {parts} LOCATION '{path}'")
    refresh(spark, name)


def refresh(spark: SparkSession, name: str) -> None:
    """Pick up partitions and files written since the table was last read."""
    try:
        spark.catalog.recoverPartitions(name)
    except AnalysisException:
        pass  # not a partitioned table
    spark.catalog.refreshTable(name)


def publish_view(spark: SparkSession, name: str, sql: str, persistent: bool = False) -> None:
    """Publish ``sql`` under ``name``; readers always get the current rows.

    A persistent view lives in a catalog database (``db.name``) and may only
    refer to catalog tables; a temporary one lives in the session.
    """
    kind = "VIEW" if persistent else "TEMPORARY VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} {name} AS {sql}")


def read_view(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)
