"""Streaming ingestion and promotion: landed files to staging to warehouse.

* ``auto_ingest`` watches one dataset folder of the landing area and appends
  each new CSV file to its staging table, bound by position and stamped with
  the file, the loading user and the load time.  Landed files are never moved
  or removed; the cleanup-candidates report lists the ones safe to remove.
* ``ingest_line_stream`` does the same for the line log of landed files.
* ``promote_stream`` reads a staging table as a change stream and promotes
  each micro-batch (see ``plans.promote``), using Spark's batch id for the
  batch partition so that a replayed batch replaces itself.

Every query keeps its progress in a checkpoint; restarting it resumes after
the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.numbers import integer_text
from strata.operators.dedup import dataset_of
from strata.plans.ingest import OUTPUT_COLUMNS, ROWS_SCHEMA, known_staging, read_staging_table, staged_rows, write_staging_tables
from strata.plans.promote import WAREHOUSE, Promoter
from strata.session import read_state, state_dir
from strata.sources.landing import CSV_FILES, CSV_READ_OPTIONS, STAGING_TARGETS, is_landed_csv, staged_filenames, target_of
from strata.streaming.sources import ANY_AGE, run_available, stream_table, write_batch_partition


def _relative_path(file_path: F.Column, dataset: str) -> F.Column:
    """``<dataset>/<delivery folder>/<file>`` out of a full file URI."""
    return F.regexp_extract(file_path, rf"({dataset}/[^/]+/[^/]+)$", 1)


def auto_ingest(
    spark: SparkSession,
    landing_root: str,
    dataset: str,
    staging_path: str,
    checkpoint: str,
    available_now: bool = True,
    line_breaks: bool = True,
) -> StreamingQuery:
    """Append each new landed CSV file of ``dataset``, plain or compressed, to its staging table.

    Fields may hold line breaks, so each file is read by one task.  If none
    does, set ``line_breaks`` to False and large plain files are split.

    Several datasets may feed one staging table; each writes under its own
    ``dataset`` partition.  Rows whose whole-number fields fail go to
    ``<staging_path>_quarantine``.
    """
    target = STAGING_TARGETS[dataset]
    schema = ", ".join(f"`{c}` string" for c in target.columns)
    options = CSV_READ_OPTIONS | ANY_AGE | {"multiLine": str(line_breaks).lower()}
    reader = spark.readStream.options(**options).option("pathGlobFilter", CSV_FILES).schema(schema)
    files = reader.csv(f"{landing_root}/{dataset}/*")
    stamped = files.select(
        *target.columns,
        _relative_path(F.col("_metadata.file_path"), dataset).alias("filename"),
        F.current_user().alias("editor"),
        F.current_timestamp().alias("modify_date"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        bad = None
        for col in target.integer_columns:
            cond = F.col(col).isNotNull() & integer_text(col).isNull()
            bad = cond if bad is None else bad | cond
        keep = batch
        if bad is not None:
            flagged = batch.withColumn("__bad", bad)
            write_batch_partition(
                flagged.filter("__bad").drop("__bad").withColumn("dataset", F.lit(dataset)),
                f"{staging_path}_quarantine",
                batch_id,
                ["dataset"],
            )
            keep = flagged.filter(~F.col("__bad")).drop("__bad")
        typed = keep.select(
            *[integer_text(c).alias(c) if c in target.integer_columns else F.col(c) for c in target.columns],
            "filename",
            "editor",
            "modify_date",
            F.lit(dataset).alias("dataset"),
        )
        write_batch_partition(typed, staging_path, batch_id, ["dataset"])

    writer = stamped.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


class LineStreamIngest:
    """Micro-batch ingestion of the line log; see ``plans.ingest``.

    A file whose exact path is staged already is skipped.  Of other files, each
    line loads once, whichever micro-batch brings it, so a file may arrive in
    parts.  The batch's own earlier attempt is left out of that test, so a
    replayed batch loads the same lines again into the same partition.
    """

    def __init__(self, spark: SparkSession, root: str, known: dict[str, DataFrame] | None = None):
        self.spark, self.root, self.known = spark, root, known or {}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        files = batch.filter(is_landed_csv() & target_of(dataset_of("file_path")).isNotNull()).select("file_path").distinct()
        if self.known:
            staged = staged_filenames(self.known).withColumnRenamed("filename", "file_path")
            files = files.join(staged, "file_path", "left_anti")
        earlier = read_state(self.spark, f"{self.root}/rows", ROWS_SCHEMA).filter(F.col("batch_id") != batch_id)
        seen = earlier.select(F.col("filename").alias("file_path"), "line_no")
        fresh = batch.join(seen, ["file_path", "line_no"], "left_anti")
        rows = staged_rows(fresh, files).withColumns(
            {"editor": F.current_user(), "modify_date": F.current_timestamp()}
        )
        write_batch_partition(rows, f"{self.root}/rows", batch_id)
        stored = read_state(self.spark, f"{self.root}/rows", ROWS_SCHEMA).filter(F.col("batch_id") == batch_id)
        write_staging_tables(stored, self.root)

    def rows(self) -> DataFrame:
        return read_state(self.spark, f"{self.root}/rows", ROWS_SCHEMA).select(*OUTPUT_COLUMNS)

    def staging_table(self, table: str) -> DataFrame:
        return read_staging_table(self.spark, self.root, table)


def ingest_line_stream(
    spark: SparkSession, lines: DataFrame, root: str, known: dict[str, DataFrame] | None = None
) -> LineStreamIngest:
    """Run the line-log ingestion over all available input; return its state."""
    ingest = LineStreamIngest(spark, root, known)
    query = (
        lines.writeStream.foreachBatch(ingest.process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return ingest


def promote_stream(
    changes: DataFrame, promoter: Promoter, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Promote a staging change stream micro-batch by micro-batch.

    Empty micro-batches do nothing, so an idle trigger writes no partition.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        promoter.write_batch(batch, batch_id)
        promoter.commit(batch, batch_id)

    writer = changes.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


# ---------------------------------------------------------------- jobs over a folder


def stream_ingest_landed_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the line log as a stream of arriving files; return the loaded lines."""
    run = state_dir(spark, "stream-ingest")
    lines = stream_table(spark, root, "landed_lines")
    return ingest_line_stream(spark, lines, run, known_staging(spark, root)).rows()


def stream_promote_item_tags_job(spark: SparkSession, root: str) -> DataFrame:
    """Promote the item-tag change stream, storing each distinct pair once."""
    run = state_dir(spark, "stream-promote")
    promoter = Promoter(spark, f"{run}/warehouse", WAREHOUSE["item_tags"], "global")
    run_available(promote_stream(stream_table(spark, root, "stg_item_tags"), promoter, f"{run}/checkpoint"))
    return promoter.table()
