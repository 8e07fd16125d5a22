"""Refresh the whole catalogue warehouse again and again over one lasting state.

Every run extracts the nine datasets from the stored responses and lands the
fetch dates that no earlier run landed, as CSV.  Streams then append the new
files to staging and promote them to one warehouse table per dataset, and the
four marts are published as views whose names stay the same from run to run.
Files that others landed, given as a log of their lines, join them in staging.

A fetch date lands once, as one delivery.  Regular runs therefore take only
dates that are over, as more responses may still arrive for the current one.
"""

from __future__ import annotations

import datetime
import uuid
import zlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.numbers import is_bad_number
from strata.functions.timeparts import utc_date
from strata.plans.extract import DATASETS, LISTING_DATASETS, counted_documents, explode_rows, stored_envelope
from strata.plans.ingest import LineIngestor
from strata.plans.promote import NAME_LISTS, WAREHOUSE, Promoter
from strata.plans.views import create_layer, publish_marts
from strata.session import path_exists, read_state, read_table, run_side_by_side, state_dir
from strata.sources.catalog import register_table
from strata.sources.landing import STAGING_TARGETS, land_csv
from strata.streaming.loading import auto_ingest, promote_stream
from strata.streaming.sources import ANY_AGE, run_available, write_batch_partition

MART_TABLES = ("item_categories", "item_tags", "item_metrics", "item_families", "cohort_families")


class CatalogRefresh:
    """The state of a catalogue warehouse under ``root``, and the run that extends it.

    ``catalog`` starts the names of the three databases (``<catalog>_staging``,
    ``<catalog>_warehouse`` and ``<catalog>_data_marts``).  By default it is
    derived from ``root``, so each state keeps its own names.

    A run that stopped half-way is repaired by the next one: dates are recorded
    as landed only after their files are complete, and the streams resume from
    their checkpoints.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: str | None = None):
        self.spark, self.root = spark, root
        self.catalog = catalog or f"catalog_{zlib.crc32(root.encode()):08x}"
        self.promoters = {
            d: Promoter(spark, f"{root}/warehouse/{d}", replace(WAREHOUSE["catalog_names"], name=d, split_by_dataset=False) if d in NAME_LISTS else WAREHOUSE[d])
            for d in STAGING_TARGETS
        }

    def run(self, responses: DataFrame, before: datetime.date | None = None, lines: DataFrame | None = None) -> None:
        """Take everything new from ``responses`` and ``lines`` through to the marts.

        Only fetch dates earlier than ``before`` land.  Leave it out if no
        response can arrive any more for a date in ``responses``: a date never
        lands twice, so later ones would be left out.
        """
        if before is not None:
            responses = responses.filter(utc_date("requested_at") < F.lit(before))
        if lines is not None:
            self._stage_lines(lines)
        work = f"{self.root}/runs/{uuid.uuid4().hex[:12]}"
        run_side_by_side(lambda n=n: self._land(responses, n, f"{work}/{n}") for n in DATASETS)
        landed = [d for d in STAGING_TARGETS if path_exists(self.spark, f"{self.root}/landing/{d}")]
        for query in [self._ingest(d) for d in landed]:
            run_available(query)
        for query in [self._promote(d) for d in STAGING_TARGETS if path_exists(self.spark, self._staging(d))]:
            run_available(query)
        self._publish()

    # -- steps of a run

    def _land(self, responses: DataFrame, name: str, work: str) -> None:
        """Extract one kind of document and land the dates not landed before."""
        spec = DATASETS[name]
        datasets = sorted(LISTING_DATASETS.values()) if name == "listing_names" else [name]
        landed = {}
        for dataset in datasets:  # one value per calendar day
            days = read_state(self.spark, f"{self.root}/landed/{dataset}", "fetch_date date")
            landed[dataset] = {r.fetch_date for r in days.distinct().collect()}
        done = set.intersection(*landed.values())
        fresh = responses.filter(~utc_date("requested_at").isin(*done)) if done else responses
        explode_rows(counted_documents(stored_envelope(self.spark, fresh, name, work)), spec).write.parquet(f"{work}/rows")
        rows = self.spark.read.parquet(f"{work}/rows")
        for dataset in datasets:
            part = rows.filter(F.col("dataset") == dataset).drop("dataset") if len(datasets) > 1 else rows
            if landed[dataset]:
                part = part.filter(~F.col("fetch_date").isin(*landed[dataset]))
            days = part.select("fetch_date").distinct().coalesce(1)
            if not days.isEmpty():
                land_csv(part, f"{self.root}/landing/{dataset}", spec.header, spec.landed, replace_partitions=True)
                days.write.mode("append").parquet(f"{self.root}/landed/{dataset}")

    def _stage_lines(self, lines: DataFrame) -> None:
        """Load the files of a line log that no earlier run loaded.

        Unreadable lines stay in quarantine.  The batches count down from -1, as
        those of landed folders count up in the same tables.
        """
        ingestor = LineIngestor(self.spark, f"{self.root}/lines")
        ingestor.run(lines)
        copied = {r.batch for r in read_state(self.spark, f"{self.root}/lines/copied", "batch int").collect()}
        for batch in sorted(set(ingestor.committed()) - copied):

            def copy(dataset: str, batch: int = batch) -> None:
                table = STAGING_TARGETS[dataset].table
                rows = ingestor.staging_table(table, batch).filter(F.col("filename").startswith(f"{dataset}/"))
                if dataset == "item_metrics":
                    write_batch_partition(rows.filter(is_bad_number("value")), f"{self.root}/lines/quarantined_metrics", batch)
                    rows = rows.filter(~is_bad_number("value"))
                if not rows.isEmpty():
                    write_batch_partition(rows.withColumn("dataset", F.lit(dataset)), f"{self.root}/staging/{table}", -1 - batch, ["dataset"])

            run_side_by_side(lambda d=d: copy(d) for d in STAGING_TARGETS)
            self.spark.createDataFrame([(batch,)], "batch int").coalesce(1).write.mode("append").parquet(f"{self.root}/lines/copied")

    def _ingest(self, dataset: str) -> StreamingQuery:
        staging = f"{self.root}/staging/{STAGING_TARGETS[dataset].table}"
        return auto_ingest(self.spark, f"{self.root}/landing", dataset, staging, f"{self.root}/checkpoints/ingest-{dataset}")

    def _staging(self, dataset: str) -> str:
        return f"{self.root}/staging/{STAGING_TARGETS[dataset].table}/dataset={dataset}"

    def _promote(self, dataset: str) -> StreamingQuery:
        path = self._staging(dataset)
        staged = self.spark.readStream.options(**ANY_AGE).schema(self.spark.read.parquet(path).schema).parquet(path)
        return promote_stream(staged.drop("batch_id"), self.promoters[dataset], f"{self.root}/checkpoints/promote-{dataset}")

    def _publish(self) -> None:
        """Register the tables, and the marts once all of their tables have rows."""
        for layer in ("staging", "warehouse", "data_marts"):
            create_layer(self.spark, f"{self.catalog}_{layer}", f"{self.root}/catalog/{layer}.db")
        for table in self.staging_tables():
            register_table(self.spark, f"{self.catalog}_staging.{table}", f"{self.root}/staging/{table}")
        tables = {}
        for dataset in self.warehouse_tables():
            tables[dataset] = f"{self.catalog}_warehouse.{dataset}"
            register_table(self.spark, tables[dataset], self.promoters[dataset].table_path)
        if all(name in tables for name in MART_TABLES):
            publish_marts(self.spark, tables, f"{self.catalog}_data_marts")

    # -- what the state holds

    def staging_tables(self) -> list[str]:
        names = sorted({t.table for t in STAGING_TARGETS.values()})
        return [t for t in names if path_exists(self.spark, f"{self.root}/staging/{t}")]

    def warehouse_tables(self) -> list[str]:
        return [d for d, p in self.promoters.items() if path_exists(self.spark, p.table_path)]

    def marts(self) -> dict[str, DataFrame]:
        """The published marts by name, as they are now."""
        views = self.spark.sql(f"SHOW VIEWS IN {self.catalog}_data_marts").filter(~F.col("isTemporary")).collect()
        return {v.viewName: self.spark.table(f"{self.catalog}_data_marts.{v.viewName}") for v in views}

    def row_counts(self) -> dict[str, tuple[int, int]]:
        """Staged and stored rows of every dataset."""

        def count(path: str) -> int:
            return self.spark.read.parquet(path).count() if path_exists(self.spark, path) else 0

        paths = [p for d, promoter in self.promoters.items() for p in (self._staging(d), promoter.table_path)]
        counts = run_side_by_side(lambda p=p: count(p) for p in paths)
        return dict(zip(self.promoters, zip(counts[::2], counts[1::2], strict=True), strict=True))


def catalog_refresh(spark: SparkSession, responses: DataFrame, root: str, lines: DataFrame | None = None) -> DataFrame:
    """Stored responses and landed files to published marts; returns rows per table and layer.

    Safe to repeat over one state at any time: it takes the fetch dates before
    the current one (UTC) that no earlier run landed.
    """
    refresh = CatalogRefresh(spark, root)
    refresh.run(responses, datetime.datetime.now(datetime.UTC).date(), lines)
    counted = [("staging", t, lambda t=t: spark.read.parquet(f"{root}/staging/{t}").count()) for t in refresh.staging_tables()]
    counted += [("warehouse", d, lambda d=d: refresh.promoters[d].table().count()) for d in refresh.warehouse_tables()]
    counted += [("mart", name, mart.count) for name, mart in refresh.marts().items()]
    counts = run_side_by_side(c[2] for c in counted)
    report = [(layer, name, n) for (layer, name, _), n in zip(counted, counts, strict=True)]
    return spark.createDataFrame(report, "layer string, table_name string, row_count bigint")


def scheduled_refresh(spark: SparkSession, responses: DataFrame, until: str, root: str) -> DataFrame:
    """Refresh twice over one state: with the responses before ``until``, then with all.

    One row per run and dataset: the rows that the run staged and promoted, and
    all that the warehouse holds after it.
    """
    refresh = CatalogRefresh(spark, root)
    before, report = refresh.row_counts(), []
    for run_no, seen in enumerate((responses.filter(F.col("requested_at") < F.lit(until).cast("timestamp")), responses), start=1):
        refresh.run(seen)
        after = refresh.row_counts()
        report += [(run_no, d, staged - before[d][0], stored - before[d][1], stored) for d, (staged, stored) in after.items()]
        before = after
    return spark.createDataFrame(report, "run_no int, dataset string, staged bigint, promoted bigint, stored bigint")


# ---------------------------------------------------------------- jobs over a folder

FIRST_RUN_UNTIL = "2026-11-01T00:00:00Z"


def catalog_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored responses and landed files to published marts; with a lasting state, only what is new."""
    tables = [read_table(spark, root, name) for name in ("api_responses", "landed_lines")]
    return catalog_refresh(spark, tables[0], state_dir(spark, "catalog-refresh"), tables[1])


def scheduled_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Two refreshes over one state, the second of which takes only the later fetch dates."""
    return scheduled_refresh(spark, read_table(spark, root, "api_responses"), FIRST_RUN_UNTIL, state_dir(spark, "scheduled-refresh"))
