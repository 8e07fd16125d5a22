"""Promotion from a change log that also holds corrections and deletions.

Runs take place at every full five minutes.  A run compares each changed row
before and after it; a row that is new or differs afterwards is an insert, and
inserts are all that reaches the warehouse.  What happened to a row within a run
does not matter, only how it ended.

The log is first reduced to the last change per row and run.  How a row was
before a run is then the entry of the run in which it changed before.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numbers import decimal_number, integer_text
from strata.session import read_state, read_table, state_dir
from strata.sources.landing import STAGING_TARGETS
from strata.streaming.sources import write_batch_partition

MINUTES = 5
ROW = ("dataset", "f1", "f2", "f3", "f4")
SCHEMA = "run_at timestamp, w1 string, w2 string, w3 string, warehouse string"


def run_time(changed_at: Column | str) -> Column:
    """The run that covers a change: the next full five minutes after it."""
    span = MINUTES * 60
    return F.timestamp_seconds((F.floor(F.unix_timestamp(changed_at) / span) + 1) * span)


def net_inserts(changes: DataFrame) -> DataFrame:
    """The staged rows that each run finds new or changed: ``run_at`` and the row's columns."""
    known = changes.where(F.col("action").isin("INSERT", "UPDATE", "DELETE"))
    after = F.when(F.col("action") != "DELETE", F.struct(*ROW))
    ended = known.groupBy("row_id", run_time("changed_at").alias("run_at")).agg(F.max_by(F.struct(after.alias("row")), F.struct("changed_at", "change_id"))["row"].alias("after"))
    before = F.lag("after").over(Window.partitionBy("row_id").orderBy("run_at"))
    return ended.withColumn("before", before).where(F.col("after").isNotNull() & ~F.col("after").eqNullSafe(F.col("before"))).select("run_at", "after.*")


def warehouse_columns(rows: DataFrame) -> DataFrame:
    """The warehouse columns of staged rows as text, with ``bad`` set where a number cannot be read."""
    dataset, fields = F.col("dataset"), [F.nullif(F.col(f"f{i}"), F.lit("")) for i in range(1, 5)]
    value, family = decimal_number(fields[0]).cast("string"), lambda f: integer_text(f).cast("string")
    metrics, cohorts, families = dataset == "item_metrics", dataset == "cohort_families", dataset == "item_families"
    links = dataset.isin("item_categories", "item_tags")
    w1 = F.when(metrics, value).when(cohorts, fields[2]).otherwise(fields[0])
    w2 = F.when(metrics | links, fields[1]).when(cohorts, family(fields[3])).when(families, family(fields[1]))
    bad = (metrics & fields[0].isNotNull() & value.isNull()) | (cohorts & fields[3].isNotNull() & w2.isNull()) | (families & fields[1].isNotNull() & w2.isNull())
    known = rows.where(dataset.isin(*STAGING_TARGETS))
    return known.select("*", w1.alias("w1"), w2.alias("w2"), F.when(metrics, fields[2]).alias("w3"), bad.alias("bad"))


class NetPromotion:
    """Nine warehouse tables under ``root``, appended to run by run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _runs(self) -> DataFrame:
        return read_state(self.spark, f"{self.root}/runs", "until timestamp, batch_id int")

    def run(self, changes: DataFrame, until: datetime.datetime | None = None) -> int | None:
        """Do all runs due since the last call, up to the time ``until`` (default: all changes in the log).

        The log must be complete up to then.  Of earlier changes only those of
        rows that changed again are looked at.  Returns the number of the stored
        batch, or None if there was no change.
        """
        last = self._runs().agg(F.max(F.struct("batch_id", "until"))).first()[0]
        new = changes if last is None else changes.where(F.col("changed_at") >= F.lit(last["until"]))
        if until is not None:
            new = new.where(run_time("changed_at") <= F.lit(until))
        end = new.agg(F.max(run_time("changed_at"))).first()[0]
        if end is None:
            return None
        batch = 0 if last is None else last["batch_id"] + 1
        seen = new
        if last is not None:
            earlier = changes.where(F.col("changed_at") < F.lit(last["until"])).join(new.select("row_id").distinct(), "row_id", "left_semi")
            seen = earlier.select(*new.columns).unionByName(new)
        rows = net_inserts(seen) if last is None else net_inserts(seen).where(F.col("run_at") > F.lit(last["until"]))
        write_batch_partition(warehouse_columns(rows), f"{self.root}/inserts", batch)
        stored = self.spark.read.parquet(f"{self.root}/inserts").where(F.col("batch_id") == batch).drop("batch_id")
        write_batch_partition(stored.where("bad").drop("w1", "w2", "w3", "bad"), f"{self.root}/quarantine", batch)
        promoted = stored.where(~F.col("bad")).select("run_at", "w1", "w2", "w3", F.col("dataset").alias("warehouse")).distinct()
        write_batch_partition(promoted, f"{self.root}/warehouse", batch, ["warehouse"])
        write_batch_partition(self.spark.createDataFrame([(end,)], "until timestamp").coalesce(1), f"{self.root}/runs", batch)
        return batch

    def table(self, dataset: str | None = None) -> DataFrame:
        """Rows of one warehouse table, or of all nine."""
        rows = read_state(self.spark, f"{self.root}/warehouse", SCHEMA).select("run_at", "warehouse", "w1", "w2", "w3")
        return rows if dataset is None else rows.where(F.col("warehouse") == dataset)


def promote_net_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """What remains inserted after each five-minute run over the staging change log."""
    promotion = NetPromotion(spark, state_dir(spark, "net-changes"))
    promotion.run(read_table(spark, root, "staging_changes"))
    return promotion.table()
