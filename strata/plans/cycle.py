"""Cycles over landed files: ingest then promote, and a mart that follows.

``ingest_promote_cycle`` loads newly landed files and promotes exactly the
rows it loaded, one delivery at a time.  ``mart_view_freshness`` reads a
published mart before and after more deliveries are promoted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbers import is_bad_number
from strata.operators.dedup import delivery_of, join_deliveries
from strata.plans.ingest import LineIngestor, known_staging
from strata.plans.promote import WAREHOUSE, Promoter
from strata.plans.views import statistics_sql
from strata.session import new_run_dir, read_table, run_side_by_side
from strata.sources.catalog import publish_view, refresh, register_table


def _suffix() -> str:
    return uuid.uuid4().hex[:10]


# ---------------------------------------------------------------- view freshness


def mart_view_freshness(spark: SparkSession, item_categories: DataFrame, since: str, root: str) -> DataFrame:
    """Read the published category mart after promoting the deliveries loaded
    before ``since``, and again after promoting the rest."""
    promoter = Promoter(spark, f"{root}/warehouse", WAREHOUSE["item_categories"], "batch")
    loaded = item_categories.groupBy(delivery_of("filename").alias("delivery")).agg(
        F.min("modify_date").alias("loaded_at")
    )
    early = loaded.filter(F.col("loaded_at") < F.lit(since).cast("timestamp")).select("delivery")
    staged = item_categories.withColumn("delivery", delivery_of("filename"))
    promoter.run(join_deliveries(staged, early, "left_semi").drop("delivery"))

    table, view = f"warehouse_item_categories_{_suffix()}", f"category_statistics_{_suffix()}"
    register_table(spark, table, promoter.table_path)
    publish_view(spark, view, statistics_sql(table, "category_name", "category"))
    spark.table(view).withColumn("read_no", F.lit(1)).write.parquet(f"{root}/reads/1")

    promoter.run(item_categories)
    refresh(spark, table)
    spark.table(view).withColumn("read_no", F.lit(2)).write.parquet(f"{root}/reads/2")
    reads = spark.read.parquet(f"{root}/reads/1").unionByName(spark.read.parquet(f"{root}/reads/2"))
    return reads.select(F.col("read_no").cast("int"), "category", "n", "delta_next", "delta_prev")


# ---------------------------------------------------------------- ingest then promote

# Output columns of each warehouse table in the cycle report, as text.
CYCLE_COLUMNS = {
    "item_categories": ("item_name", "category_name"),
    "item_tags": ("item_name", "tag_name"),
    "item_metrics": ("value", "metric", "item_name"),
    "cohort_families": ("cohort_name", "family_id"),
    "item_families": ("item_name", "family_id"),
}


def _as_report(name: str, table: DataFrame) -> DataFrame:
    if name == "catalog_names":
        return table.select(
            F.col("dataset").alias("warehouse"),
            F.col("name").alias("w1"),
            F.lit(None).cast("string").alias("w2"),
            F.lit(None).cast("string").alias("w3"),
        )
    cols = [F.col(c).cast("string") for c in CYCLE_COLUMNS[name]]
    cols += [F.lit(None).cast("string")] * (3 - len(cols))
    return table.select(F.lit(name).alias("warehouse"), *[c.alias(f"w{i + 1}") for i, c in enumerate(cols)])


def ingest_promote_cycle(
    spark: SparkSession, lines: DataFrame, known: dict[str, DataFrame], root: str
) -> DataFrame:
    """Ingest new landed files, then promote the rows just staged.

    Lines whose ``family_id`` is not a whole number stay in the ingest
    quarantine; metric values that are not numbers go to the promotion
    quarantine instead of failing the cycle.
    """
    ingestor = LineIngestor(spark, f"{root}/ingest", known)
    if ingestor.run(lines) is None:
        return spark.createDataFrame([], "warehouse string, w1 string, w2 string, w3 string")

    def promote_one(name: str, spec) -> DataFrame | None:
        staged = ingestor.staging_table(spec.staging)
        if name == "item_metrics":
            staged.filter(is_bad_number("value")).write.parquet(f"{root}/quarantine/{name}")
            staged = staged.filter(~is_bad_number("value"))
        promoter = Promoter(spark, f"{root}/warehouse/{name}", spec, "batch")
        if promoter.run(staged) is None:
            return None
        return _as_report(name, promoter.table())

    results = run_side_by_side(lambda n=n, s=s: promote_one(n, s) for n, s in WAREHOUSE.items())
    parts = [r for r in results if r is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs over a folder

VIEW_SPLIT = "2026-11-01T00:00:00Z"


def mart_view_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "view-freshness")
    return mart_view_freshness(spark, read_table(spark, root, "stg_item_categories"), VIEW_SPLIT, run)


def ingest_promote_cycle_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "ingest-promote")
    return ingest_promote_cycle(spark, read_table(spark, root, "landed_lines"), known_staging(spark, root), run)
