"""The whole warehouse kept current from the stream of landed files.

Chained queries take every landed line from file to staging and from staging to
the warehouse, and the four marts follow (see ``streaming.totals``):

    landed lines -> staging tables -> warehouse tables -> mart totals -> views

The queries run once over what is there, or together at an interval until they
are stopped.  All state lies under one folder, from which a later run resumes.
"""

from __future__ import annotations

import threading
import zlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.numbers import is_bad_number
from strata.operators.dedup import dataset_of
from strata.plans.ingest import known_staging
from strata.plans.promote import NAME_LISTS, WAREHOUSE, Promoter, WarehouseSpec, inserts_only
from strata.session import path_exists, run_side_by_side, state_dir
from strata.sources.landing import STAGING_TARGETS, StagingTarget
from strata.streaming.loading import LineStreamIngest
from strata.streaming.sources import ANY_AGE, run_available, stream_table, trigger_of, watch, write_batch_partition
from strata.streaming.totals import MartTotals

LINKS = ("item_categories", "item_tags", "item_metrics", "item_families", "cohort_families")
#: The batch of the rows that were staged before the streams started; streams count from 0.
FIRST = -1
#: Set before the file names of arriving rows, which form deliveries of their own even in a folder staged before.
ARRIVED = "arrived:"


class StreamingWarehouse:
    """Staging, nine warehouse tables and four marts under ``root``.

    ``known`` are the staging tables at the start.  Their rows are promoted
    once, and lines of files they name never load again.
    """

    def __init__(self, spark: SparkSession, root: str, known: dict[str, DataFrame], database: str | None = None):
        self.spark, self.root, self.known = spark, root, known
        self.database = database or f"marts_{zlib.crc32(root.encode()):08x}"
        self.ingest = LineStreamIngest(spark, f"{root}/ingest", known)
        self.promoters = {d: Promoter(spark, f"{root}/warehouse/{d}", self._spec(d)) for d in STAGING_TARGETS}
        self.totals = MartTotals(spark, f"{root}/totals", {name: self.promoters[name] for name in LINKS})

    @staticmethod
    def _spec(dataset: str) -> WarehouseSpec:
        return replace(WAREHOUSE["catalog_names"], name=dataset, split_by_dataset=False) if dataset in NAME_LISTS else WAREHOUSE[dataset]

    def start_from_staging(self) -> None:
        """Promote the rows staged so far, unless an earlier run did."""
        if path_exists(self.spark, f"{self.root}/started"):
            return

        def promote(dataset: str) -> None:
            staged = self.known.get(STAGING_TARGETS[dataset].table)
            if staged is not None:
                rows = staged.where(dataset_of("filename") == dataset) if dataset in NAME_LISTS else staged
                self.promoters[dataset].write_batch(rows, FIRST)
                self.promoters[dataset].commit(rows, FIRST)

        run_side_by_side(lambda d=d: promote(d) for d in STAGING_TARGETS)
        self.spark.range(1).write.mode("overwrite").parquet(f"{self.root}/started")

    # -- the queries

    def ingest_query(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Append arriving lines to staging with audit columns; unreadable family ids go to quarantine."""
        writer = lines.writeStream.queryName(f"ingest {self.database}").foreachBatch(self.ingest.process)
        return writer.option("checkpointLocation", f"{self.root}/checkpoints/ingest").trigger(**trigger_of(every)).start()

    def table_changes(self, table: str) -> DataFrame:
        """The rows added to a staging table, as a stream of changes with an ``action``."""
        target: StagingTarget = next(t for t in STAGING_TARGETS.values() if t.table == table)
        columns = [f"{c} {'bigint' if c in target.integer_columns else 'string'}" for c in target.columns]
        schema = ", ".join([*columns, "filename string, editor string, modify_date timestamp, batch_id int"])
        path = f"{self.root}/ingest/staging/{table}"
        if not path_exists(self.spark, path):
            self.spark.createDataFrame([], schema).write.partitionBy("batch_id").parquet(path)
        # A batch loaded again after a stop replaces its files; its rows then come from the new ones.
        stream = self.spark.readStream.options(**ANY_AGE).option("ignoreMissingFiles", "true").schema(schema)
        return stream.parquet(path).drop("batch_id").withColumn("action", F.lit("INSERT"))

    def promotion_query(self, table: str, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        """Promote the inserts among ``changes`` of a staging table; unreadable metric values go to quarantine."""
        datasets = [d for d, t in STAGING_TARGETS.items() if t.table == table]

        def promote(dataset: str, rows: DataFrame, batch_id: int) -> None:
            part = rows.where(dataset_of("filename") == dataset)
            if dataset == "item_metrics":
                write_batch_partition(part.where(is_bad_number("value")), f"{self.root}/quarantine/{dataset}", batch_id)
                part = part.where(~is_bad_number("value"))
            part = part.withColumn("filename", F.concat(F.lit(ARRIVED), "filename"))
            self.promoters[dataset].write_batch(part, batch_id)
            self.promoters[dataset].commit(part, batch_id)

        def process(batch: DataFrame, batch_id: int) -> None:
            rows = inserts_only(batch).drop("action")
            if not rows.isEmpty():
                run_side_by_side(lambda d=d: promote(d, rows, batch_id) for d in datasets)

        writer = changes.writeStream.queryName(f"promote {table} {self.database}").foreachBatch(process)
        return writer.option("checkpointLocation", f"{self.root}/checkpoints/{table}").trigger(**trigger_of(every)).start()

    def promotion_queries(self, every: str | None = None) -> list[StreamingQuery]:
        tables = dict.fromkeys(t.table for t in STAGING_TARGETS.values())
        return [self.promotion_query(t, self.table_changes(t), every) for t in tables]

    # -- running them

    def run(self, lines: DataFrame) -> None:
        """Take all lines that are there through to the marts."""
        self.start_from_staging()
        run_available(self.ingest_query(lines))
        for query in self.promotion_queries():
            run_available(query)
        self.refresh_marts()

    def keep_running(self, lines: DataFrame, every: str = "5 minutes", pause: float = 60.0, stop: threading.Event | None = None) -> None:
        """Run all queries at an interval until one fails, ``stop`` is set or the process is interrupted."""
        self.start_from_staging()
        self.refresh_marts()
        watch([self.ingest_query(lines, every), *self.promotion_queries(every)], self.refresh_marts, pause, stop)

    def refresh_marts(self) -> None:
        """Count newly promoted batches and publish the marts, if there are any."""
        published = f"{self.root}/catalog/marts.db"
        while self.totals.update() is not None or not self.spark.catalog.databaseExists(self.database):
            self.totals.publish(self.database, published)

    def marts(self) -> dict[str, DataFrame]:
        """The published marts, by name."""
        names = ("category_statistics", "tag_statistics", "metric_ranking", "category_cohort_matrix")
        return {name: self.spark.table(f"{self.database}.{name}") for name in names}


def measures(marts: dict[str, DataFrame]) -> DataFrame:
    """All marts in one table: ``mart, row_key, measure, value``, one row per cell."""
    out = None
    for name, mart in marts.items():
        key, *columns = mart.columns
        cells = mart.select(F.lit(name).alias("mart"), F.col(key).alias("row_key"), F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("bigint").alias("value")) for c in columns])).alias("cell"))
        cells = cells.select("mart", "row_key", "cell.*")
        out = cells if out is None else out.unionByName(cells)
    return out


def stream_warehouse_marts_job(spark: SparkSession, root: str) -> DataFrame:
    """All four marts after the stream of landed files went through staging and warehouse."""
    warehouse = StreamingWarehouse(spark, state_dir(spark, "stream-warehouse"), known_staging(spark, root))
    warehouse.run(stream_table(spark, root, "landed_lines"))
    return measures(warehouse.marts())
