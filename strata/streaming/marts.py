"""Marts kept current from the staging change stream.

``TagStatisticsStream`` promotes each micro-batch of staged item-tag rows
(per-delivery distinct, as ``plans.promote``), then updates the per-tag
counts incrementally: the counts of batch ``N`` are the counts of the latest
earlier batch plus the counts of the rows batch ``N`` promoted.  The gaps are
recomputed over that counts table only (one row per tag), never over the
warehouse.  Every output is written under its batch id, so a re-run batch
recomputes the same version from the same predecessor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.deltas import neighbour_deltas
from strata.plans.promote import WAREHOUSE, Promoter
from strata.session import new_run_dir, path_exists
from strata.streaming.sources import run_available, stream_table, write_batch_partition


class TagStatisticsStream:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.promoter = Promoter(spark, f"{root}/warehouse", WAREHOUSE["item_tags"], "batch")

    def _previous_counts(self, batch_id: int) -> DataFrame | None:
        if not path_exists(self.spark, f"{self.root}/counts"):
            return None
        counts = self.spark.read.parquet(f"{self.root}/counts")
        earlier = counts.filter(F.col("batch_id") < batch_id)
        top = earlier.agg(F.max("batch_id")).first()[0]
        if top is None:
            return None
        return earlier.filter(F.col("batch_id") == top).drop("batch_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        self.promoter.write_batch(batch, batch_id)
        self.promoter.commit(batch, batch_id)
        promoted = self.spark.read.parquet(self.promoter.table_path).filter(F.col("batch_id") == batch_id)
        delta = promoted.groupBy(F.col("tag_name").alias("tag")).agg(F.count(F.lit(1)).alias("n"))
        previous = self._previous_counts(batch_id)
        counts = delta if previous is None else previous.unionByName(delta)
        counts = counts.groupBy("tag").agg(F.sum("n").cast("bigint").alias("n"))
        write_batch_partition(counts, f"{self.root}/counts", batch_id)
        current = self.spark.read.parquet(f"{self.root}/counts").filter(F.col("batch_id") == batch_id).drop("batch_id")
        mart = neighbour_deltas(current, "tag").select("tag", "n", "delta_next", "delta_prev")
        write_batch_partition(mart, f"{self.root}/mart", batch_id)

    def current(self) -> DataFrame:
        """The mart of the latest completed batch."""
        mart = self.spark.read.parquet(f"{self.root}/mart")
        top = mart.agg(F.max("batch_id")).first()[0]
        return mart.filter(F.col("batch_id") == top).drop("batch_id")


def maintain_tag_statistics(spark: SparkSession, changes: DataFrame, root: str) -> TagStatisticsStream:
    """Run the incremental tag mart over all available changes."""
    job = TagStatisticsStream(spark, root)
    query = (
        changes.writeStream.foreachBatch(job.process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return job


def stream_tag_statistics_job(spark: SparkSession, root: str) -> DataFrame:
    """The tag mart maintained from the item-tag change stream."""
    run = new_run_dir(spark, "stream-tag-statistics")
    return maintain_tag_statistics(spark, stream_table(spark, root, "stg_item_tags"), run).current()
