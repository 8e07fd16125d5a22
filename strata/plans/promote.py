"""Promotion of staged rows into typed warehouse tables.

Staging is only ever appended to, so every staged row is an insert change.
Promotion keeps the business columns, casts them, keeps repeated rows of one
delivery once (NULL equal to NULL) and appends the result.  Two modes:

* ``batch``: distinct per delivery; a row delivered twice is stored twice.
* ``global``: each distinct row once over all deliveries; a later delivery
  appends only rows not stored yet.

Either way the warehouse ends up the same whatever the batch sizes are,
because each batch is also compared with what earlier batches stored (within
the same delivery for ``batch``, everywhere for ``global``).

Exactly-once: every batch writes its own ``batch_id`` partition with dynamic
overwrite, and files are recorded as promoted only after the data is written.
A batch re-run after a failure replaces its partition instead of adding to it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.numbers import whole_number
from strata.operators.dedup import dataset_of, delivery_of
from strata.session import new_run_dir, path_exists, read_state, read_table, run_side_by_side, state_dir
from strata.sources.catalog import refresh


@dataclass(frozen=True)
class WarehouseSpec:
    """A warehouse table fed by one staging table."""

    name: str
    staging: str
    columns: Callable[[], list[Column]]  # typed business columns, in order
    split_by_dataset: bool = False  # one warehouse table per landed dataset


def _cols(*names: str) -> Callable[[], list[Column]]:
    return lambda: [F.col(n) for n in names]


WAREHOUSE: dict[str, WarehouseSpec] = {
    "catalog_names": WarehouseSpec("catalog_names", "stg_catalog_names", _cols("name"), split_by_dataset=True),
    "item_categories": WarehouseSpec("item_categories", "stg_item_categories", _cols("item_name", "category_name")),
    "item_tags": WarehouseSpec("item_tags", "stg_item_tags", _cols("item_name", "tag_name")),
    "item_metrics": WarehouseSpec(
        "item_metrics",
        "stg_item_metrics",
        lambda: [whole_number("value", "metric value").alias("value"), F.col("metric"), F.col("item_name")],
    ),
    "cohort_families": WarehouseSpec(
        "cohort_families", "stg_cohort_families", lambda: [F.col("cohort_name"), F.col("family_id").cast("bigint")]
    ),
    "item_families": WarehouseSpec(
        "item_families", "stg_item_families", lambda: [F.col("item_name"), F.col("family_id").cast("bigint")]
    ),
}


#: Landed datasets that feed ``catalog_names``.
NAME_LISTS = ("item_names", "categories", "tags", "cohorts")


def warehouse_rows(staged: DataFrame, spec: WarehouseSpec, mode: str = "batch") -> DataFrame:
    """Typed, distinct rows of a set of staged changes, with their delivery."""
    keys = [delivery_of("filename").alias("delivery")]
    if spec.split_by_dataset:
        keys.append(dataset_of("filename").alias("dataset"))
    rows = staged.select(*keys, *spec.columns())
    if mode == "global":
        names = [c for c in rows.columns if c != "delivery"]
        return rows.groupBy(*names).agg(F.min("delivery").alias("delivery")).select(*rows.columns)
    return rows.distinct()


#: Buckets of a new table that stores each row once.  Pick a multiple of the cores that promote into it.
BUCKETS = 64


class BucketedRows:
    """A table bucketed by a digest of its rows, to which only new rows are added.

    As it is stored by digest, comparing a batch with it moves the batch's rows to the stored ones,
    which stay where they are.  It keeps the number of buckets it was created with.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.name = f"rows_{zlib.crc32(path.encode()):08x}"

    def _register(self, columns: StructType) -> None:
        """Make the folder known to the session's catalog, as it may come from an earlier one."""
        if not path_exists(self.spark, f"{self.path}-buckets"):
            self.spark.createDataFrame([(BUCKETS,)], "n int").coalesce(1).write.parquet(f"{self.path}-buckets")
        self.buckets = self.spark.read.parquet(f"{self.path}-buckets").first().n
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({fields}, digest bigint, batch_id int) USING parquet OPTIONS (partitionOverwriteMode 'dynamic')"
            f" PARTITIONED BY (batch_id) CLUSTERED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
        )
        if path_exists(self.spark, self.path):
            refresh(self.spark, self.name)

    def not_stored(self, rows: DataFrame, keys: list[str], batch: int) -> DataFrame:
        """The rows that no other batch stored, with their ``digest``; NULL equals NULL."""
        self._register(rows.schema)
        new, old = rows.withColumn("digest", F.xxhash64(*keys)), self.spark.table(self.name).filter(F.col("batch_id") != batch)
        # Counted rather than listed, so that Spark takes the digest alone as join key, by which the old rows are stored.
        equal = sum((new[k].eqNullSafe(old[k]).cast("int") for k in keys), F.lit(0))
        return new.join(old, (new["digest"] == old["digest"]) & (equal == len(keys)), "left_anti")

    def write(self, rows: DataFrame, batch: int) -> None:
        """Store the result of :meth:`not_stored` as the batch's partition, replacing an earlier attempt."""
        dealt = rows.repartition(self.buckets, "digest").withColumn("batch_id", F.lit(batch))
        dealt.write.insertInto(self.name, overwrite=True)
        refresh(self.spark, self.name)


def _null_safe_anti(new: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
    cond = [new[k].eqNullSafe(old[k]) for k in keys]
    return new.join(old, cond, "left_anti")


class Promoter:
    """Promotion into one warehouse table kept under ``root``.

    ``root/table`` holds the rows and ``root/promoted`` the staged files already
    promoted.  In batch mode the rows are partitioned by delivery and
    ``batch_id`` (and first by ``dataset`` for the name lists), so the comparison
    reads only the deliveries of the current batch.  In global mode they are
    partitioned by ``batch_id`` alone (a batch that is run again, perhaps with
    more files, replaces all that its failed attempt wrote) and bucketed, so
    that comparing a batch with all stored rows shuffles only the batch.
    """

    def __init__(self, spark: SparkSession, root: str, spec: WarehouseSpec, mode: str = "batch"):
        if mode not in ("batch", "global"):
            raise ValueError(f"unknown promotion mode {mode!r}")
        self.spark, self.root, self.spec, self.mode = spark, root, spec, mode

    @property
    def table_path(self) -> str:
        return f"{self.root}/table"

    def _read(self, name: str) -> DataFrame | None:
        path = f"{self.root}/{name}"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def _write_partition(self, df: DataFrame, name: str) -> None:
        parts = ["batch_id"]
        if name == "table":
            parts = ["dataset", "delivery", "batch_id"] if self.spec.split_by_dataset else ["delivery", "batch_id"]
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(f"{self.root}/{name}")
        )

    def next_batch(self) -> int:
        log = self._read("promoted")
        if log is None:
            return 0
        top = log.agg(F.max("batch_id")).first()[0]
        return 0 if top is None else int(top) + 1

    def committed_batches(self) -> list[int]:
        """Numbers of the batches that are completely stored."""
        log = read_state(self.spark, f"{self.root}/promoted", "filename string, batch_id int")
        return sorted(r.batch_id for r in log.select("batch_id").distinct().collect())

    def new_changes(self, staged: DataFrame) -> DataFrame:
        """Staged rows of files not promoted yet."""
        log = self._read("promoted")
        if log is None:
            return staged
        return staged.join(log.select("filename"), "filename", "left_anti")

    # -- the two phases of a batch
    def write_batch(self, changes: DataFrame, batch: int) -> DataFrame:
        """Write the batch's rows to its partition (replacing an earlier attempt)."""
        rows = warehouse_rows(changes, self.spec, self.mode)
        keys = [c for c in rows.columns if c != "delivery"]
        if self.mode == "global":
            bucketed = BucketedRows(self.spark, self.table_path)
            rows = bucketed.not_stored(rows, keys, batch)
            bucketed.write(rows, batch)
            return rows.drop("digest")
        stored = self._read("table")
        if stored is not None:
            # The names of the batch's deliveries are few; the scan skips all other partitions.
            deliveries = [r.delivery for r in rows.select("delivery").distinct().collect()]
            earlier = stored.filter((F.col("batch_id") != batch) & F.col("delivery").isin(deliveries))
            rows = _null_safe_anti(rows, earlier, ["delivery", *keys])
        self._write_partition(rows.withColumn("batch_id", F.lit(batch)), "table")
        return rows

    def commit(self, changes: DataFrame, batch: int) -> None:
        """Record the batch's files as promoted."""
        files = changes.select("filename").distinct().withColumn("batch_id", F.lit(batch))
        self._write_partition(files, "promoted")

    def run(self, staged: DataFrame) -> int | None:
        """Promote all staged files not promoted yet; None when there is nothing new."""
        changes = self.new_changes(staged)
        if changes.isEmpty():
            return None
        batch = self.next_batch()
        self.write_batch(changes, batch)
        self.commit(changes, batch)
        return batch

    def table(self) -> DataFrame:
        """The stored warehouse rows, without delivery and batch bookkeeping."""
        df = self.spark.read.parquet(self.table_path)
        return df.drop("delivery", "batch_id", "digest")


# ---------------------------------------------------------------- change reads


def changes_since(staged: DataFrame, since: str) -> DataFrame:
    """Rows appended to a staging table after ``since``, as insert changes.

    Staging is append-only, so every change is an ``INSERT``; keeping only
    inserts is the same filter promotion applies to any change feed.
    """
    changes = staged.filter(F.col("modify_date") > F.lit(since).cast("timestamp")).withColumn(
        "action", F.lit("INSERT")
    )
    return inserts_only(changes)


def inserts_only(changes: DataFrame, action_col: str = "action") -> DataFrame:
    """Change rows whose action is exactly ``INSERT``."""
    return changes.filter(F.col(action_col) == "INSERT")


# ---------------------------------------------------------------- jobs over a folder


def promote_job(spark: SparkSession, root: str, name: str, mode: str) -> DataFrame:
    """Promote what is new to the job's state folder; return the whole warehouse table."""
    spec = WAREHOUSE[name]
    promoter = Promoter(spark, state_dir(spark, f"promote-{name}-{mode}"), spec, mode)
    promoter.run(read_table(spark, root, spec.staging))
    return promoter.table()


def promote_item_categories_job(spark: SparkSession, root: str) -> DataFrame:
    """Promote staged item-category links, distinct per delivery."""
    return promote_job(spark, root, "item_categories", "batch")


def promote_item_tags_job(spark: SparkSession, root: str) -> DataFrame:
    """Promote staged item-tag links, distinct per delivery."""
    return promote_job(spark, root, "item_tags", "batch")


def promote_item_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Promote staged metric rows with whole-number values, distinct per delivery."""
    return promote_job(spark, root, "item_metrics", "batch")


def promote_cohort_families_job(spark: SparkSession, root: str) -> DataFrame:
    """Promote staged cohort-family links, distinct per delivery."""
    return promote_job(spark, root, "cohort_families", "batch")


def promote_item_families_job(spark: SparkSession, root: str) -> DataFrame:
    """Promote staged item-family links, distinct per delivery."""
    return promote_job(spark, root, "item_families", "batch")


def promote_catalog_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Promote the four name lists, one warehouse table per list, distinct per delivery."""
    staged, state = read_table(spark, root, "stg_catalog_names"), state_dir(spark, "promote-catalog_names-batch")
    spec = replace(WAREHOUSE["catalog_names"], split_by_dataset=False)

    def promote(dataset: str) -> DataFrame:
        promoter = Promoter(spark, f"{state}/{dataset}", spec)
        promoter.run(staged.filter(F.col("filename").startswith(f"{dataset}/")))
        stored = read_state(spark, promoter.table_path, "name string")
        return stored.select(F.lit(dataset).alias("dataset"), "name")

    tables = run_side_by_side(lambda d=d: promote(d) for d in NAME_LISTS)
    return reduce(DataFrame.unionByName, tables)


def promote_item_tags_global_job(spark: SparkSession, root: str) -> DataFrame:
    """Promote staged item-tag links, each distinct pair stored once."""
    return promote_job(spark, root, "item_tags", "global")


def promote_item_categories_global_job(spark: SparkSession, root: str) -> DataFrame:
    """Promote staged item-category links, each distinct pair stored once."""
    return promote_job(spark, root, "item_categories", "global")


def promote_item_metrics_global_job(spark: SparkSession, root: str) -> DataFrame:
    """Promote staged metric rows with whole-number values, each distinct row stored once."""
    return promote_job(spark, root, "item_metrics", "global")


def promote_cohort_families_global_job(spark: SparkSession, root: str) -> DataFrame:
    """Promote staged cohort-family links, each distinct link stored once."""
    return promote_job(spark, root, "cohort_families", "global")


def promote_item_families_global_job(spark: SparkSession, root: str) -> DataFrame:
    """Promote staged item-family links, each distinct link stored once."""
    return promote_job(spark, root, "item_families", "global")


def deliveries_in_load_order(staged: DataFrame) -> list[str]:
    """Deliveries ordered by their first load time (one row per delivery)."""
    order = staged.groupBy(delivery_of("filename").alias("delivery")).agg(F.min("modify_date").alias("t"))
    return [r.delivery for r in order.orderBy("t", "delivery").collect()]


def promote_replay_safe_job(spark: SparkSession, root: str) -> DataFrame:
    """Promote item-tag deliveries one batch each, in load order.

    The second batch (the first, if there is only one) stops after writing, and
    a new promoter resumes from the stored state."""
    staged = read_table(spark, root, "stg_item_tags")
    state, spec = new_run_dir(spark, "promote-replay"), WAREHOUSE["item_tags"]
    deliveries = deliveries_in_load_order(staged)
    for i, delivery in enumerate(deliveries):
        arrived = staged.filter(F.col("filename").startswith(f"{delivery}/") & (delivery_of("filename") == delivery))
        if i == min(1, len(deliveries) - 1):
            stopped = Promoter(spark, state, spec, "batch")
            stopped.write_batch(stopped.new_changes(arrived), stopped.next_batch())
        Promoter(spark, state, spec, "batch").run(arrived)
    return Promoter(spark, state, spec, "batch").table()


CHANGES_SINCE = "2026-11-01T00:00:00Z"


def changes_since_job(spark: SparkSession, root: str) -> DataFrame:
    return changes_since(read_table(spark, root, "stg_item_tags"), CHANGES_SINCE)
