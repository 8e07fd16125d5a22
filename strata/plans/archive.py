"""Loading archived exports, whose columns are found by their header names.

Another tool wrote these files: their columns move, appear and vanish from file
to file.  Each file's header line is turned into the places of the columns that
its dataset needs, and these places are joined to the file's lines.  A file that
lacks a column is rejected whole and listed with the names it lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.csvtext import csv_fields
from strata.operators.dedup import dataset_of
from strata.plans.extract import DATASETS, LISTING_DATASETS
from strata.plans.ingest import OUTPUT_COLUMNS, ROWS_SCHEMA, bad_integer_field, write_staging_tables
from strata.session import read_state, read_table, state_dir
from strata.sources.landing import MAX_FIELDS, is_data_line, target_of
from strata.streaming.sources import write_batch_partition

#: Header names of every landed dataset, in staging order.
HEADERS = {d: DATASETS["listing_names"].header for d in LISTING_DATASETS.values()} | {n: s.header for n, s in DATASETS.items() if n != "listing_names"}


def wanted_names(dataset: Column) -> Column:
    """The header names a dataset needs, as an array; NULL for unknown datasets."""
    pairs = [part for name, header in HEADERS.items() for part in (F.lit(name), F.array(*map(F.lit, header)))]
    return F.try_element_at(F.create_map(*pairs), dataset)


def file_columns(lines: DataFrame) -> DataFrame:
    """One row per archived file of a known dataset: ``file_path, places, missing``.

    ``places`` holds the position (from 1) of each wanted column, the first of
    repeated names; ``missing`` the wanted names that the header lacks.
    """
    header, wanted = F.coalesce(csv_fields("line"), F.array().cast("array<string>")), wanted_names(dataset_of("file_path"))
    headers = lines.where("line_no = 1").select("file_path", header.alias("header"), wanted.alias("wanted")).where("wanted IS NOT NULL")
    places = F.transform("wanted", lambda name: F.array_position("header", name).cast("int"))
    return headers.select("file_path", places.alias("places"), F.filter("wanted", lambda name: ~F.coalesce(F.array_contains("header", name), F.lit(False))).alias("missing"))


def archived_rows(lines: DataFrame, columns: DataFrame) -> DataFrame:
    """The data lines of all accepted files as staged rows, fields in staging order."""
    accepted = columns.where(F.size("missing") == 0).select("file_path", "places")
    data = lines.where(is_data_line()).select("file_path", "line_no", csv_fields("line").alias("fields")).join(accepted, "file_path")
    fields = [F.get("fields", F.get("places", F.lit(i)) - 1).alias(f"f{i + 1}") for i in range(MAX_FIELDS)]
    dataset = dataset_of("file_path")
    rows = data.select(target_of(dataset).alias("target"), dataset.alias("dataset"), F.col("file_path").alias("filename"), "line_no", *fields)
    return rows.withColumn("bad_field", bad_integer_field())


def archive_backfill(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Load the archived files that no earlier run over ``root`` loaded or rejected.

    Rows go to the six staging tables with audit columns, those whose family id
    is not a whole number to ``quarantine``, and the names that rejected files
    lack to ``rejected``.  Returns all loaded rows.
    """
    finished = read_state(spark, f"{root}/files", "file_path string, missing array<string>, batch_id int")
    batch = (finished.agg(F.max("batch_id")).first()[0] or 0) + 1
    columns = file_columns(lines).join(finished.select("file_path"), "file_path", "left_anti")
    rows = archived_rows(lines, columns).withColumns({"editor": F.current_user(), "modify_date": F.current_timestamp()})
    write_batch_partition(rows, f"{root}/rows", batch)
    loaded = read_state(spark, f"{root}/rows", ROWS_SCHEMA)
    write_staging_tables(loaded.where(F.col("batch_id") == batch), root)
    write_batch_partition(columns.select("file_path", "missing"), f"{root}/files", batch)  # last, so that a stopped run is repeated
    return loaded.select(*OUTPUT_COLUMNS)


def rejected_files(spark: SparkSession, root: str) -> DataFrame:
    """The files that a backfill rejected, with the header names they lack."""
    return read_state(spark, f"{root}/files", "file_path string, missing array<string>").where(F.size("missing") > 0)


def archive_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Archived exports loaded by header name, plain and compressed ones alike."""
    loaded = archive_backfill(spark, read_table(spark, root, "archive_lines"), state_dir(spark, "archive"))
    return loaded.drop("editor", "modify_date")
