"""The landing area: CSV files written by the extractor and read by the loader.

Two views of the same files are supported.

* Real CSV folders, written with ``land_csv`` and read with
  ``read_landed_csv``.  Both sides use a doubled quote as the escape and keep
  outer spaces, so every value survives a round trip except that an empty
  string comes back as NULL.  Files bind to columns by position.
* A line log of landed files (``file_path, line_no, line, landed_at``), as a
  landing collector records them.  ``parse_lines`` splits each data line into
  positional fields inside the JVM, tolerating short, long and quoted lines,
  and ``route_files`` sends each file to its staging table by exact name rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.csvtext import csv_fields
from strata.operators.dedup import dataset_of

# Writer and reader options that make values survive a round trip.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "enforceSchema": "true",
}


#: File names of landed CSV, plain or compressed; Spark unpacks by the ending.
CSV_FILES = "*.csv{,.gz,.bz2,.zst,.deflate}"


@dataclass(frozen=True)
class StagingTarget:
    """A staging table and the business columns its files bind to, in order."""

    table: str
    columns: tuple[str, ...]
    integer_columns: tuple[str, ...] = ()


# Staging table of each landed dataset, with its business columns in file order.
STAGING_TARGETS: dict[str, StagingTarget] = {
    "item_names": StagingTarget("stg_catalog_names", ("name", "url")),
    "categories": StagingTarget("stg_catalog_names", ("name", "url")),
    "tags": StagingTarget("stg_catalog_names", ("name", "url")),
    "cohorts": StagingTarget("stg_catalog_names", ("name", "url")),
    "item_categories": StagingTarget("stg_item_categories", ("item_name", "category_name")),
    "item_tags": StagingTarget("stg_item_tags", ("item_name", "tag_name")),
    "item_metrics": StagingTarget("stg_item_metrics", ("value", "metric", "item_name")),
    "cohort_families": StagingTarget(
        "stg_cohort_families", ("family_name", "family_url", "cohort_name", "family_id"), ("family_id",)
    ),
    "item_families": StagingTarget("stg_item_families", ("item_name", "family_id"), ("family_id",)),
}

STAGING_TABLES = tuple(dict.fromkeys(t.table for t in STAGING_TARGETS.values()))
MAX_FIELDS = 4


# ---------------------------------------------------------------- CSV folders


def land_csv(
    df: DataFrame,
    path: str,
    header: Sequence[str],
    columns: Sequence[str],
    partition_col: str | None = "fetch_date",
    replace_partitions: bool = False,
) -> None:
    """Write ``columns`` under the names in ``header`` as CSV with a header line.

    With ``partition_col`` each value becomes its own delivery folder.  The
    target folder must not exist yet, unless ``replace_partitions`` is set: then
    the deliveries in ``df`` are added, replacing what an interrupted attempt at
    them left behind.
    """
    cols = [F.col(c).cast("string").alias(h) for c, h in zip(columns, header, strict=True)]
    writer_df = df.select(*cols, *([F.col(partition_col)] if partition_col else []))
    writer = writer_df.write.mode("overwrite" if replace_partitions else "errorifexists").options(**CSV_WRITE_OPTIONS)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.csv(path)


def read_landed_csv(
    spark: SparkSession, path: str, columns: Sequence[str], glob: str = "*.csv"
) -> DataFrame:
    """Read landed CSV files by position into text ``columns`` plus ``filename``.

    The header line is skipped and not used for names; short lines give NULLs
    and extra fields are dropped.  ``glob`` matches whole file names, so
    ``types.csv`` never picks up ``item_types.csv``.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .schema(schema)
        .csv(path)
    )
    return df.select(*columns, F.col("_metadata.file_path").alias("filename"))


def read_by_name(spark: SparkSession, path: str, names: Sequence[str] | None = None) -> DataFrame:
    """Read a landed list by its header, with types inferred from the values.

    This is how one landed list drives the next fetch (``read_by_name(...)
    .select("url")``).  If ``names`` are given, a header with others or without
    one of them raises ``ValueError``, which tells them apart.  All files must
    have the same columns in the same order.
    """
    options = CSV_READ_OPTIONS | {"enforceSchema": "false", "inferSchema": "true"}
    df = spark.read.options(**options).option("pathGlobFilter", CSV_FILES).option("recursiveFileLookup", "true").csv(path)
    if names is not None and set(df.columns) != set(names):
        missing, unexpected = sorted(set(names) - set(df.columns)), sorted(set(df.columns) - set(names))
        raise ValueError(f"header of {path}: missing {missing}, unexpected {unexpected}")
    return df


# ---------------------------------------------------------------- line log


def is_landed_csv(file_path: Column | str = "file_path") -> Column:
    """True for paths ending exactly in ``.csv`` (``.csv.tmp`` and ``.txt`` are not)."""
    col = F.col(file_path) if isinstance(file_path, str) else file_path
    return col.endswith(".csv")


def is_data_line() -> Column:
    """Lines after the header that are not empty."""
    return (F.col("line_no") > 1) & (F.col("line") != "")


def target_of(dataset: Column) -> Column:
    """The staging table of a dataset name, NULL for unknown datasets."""
    out = None
    for ds, target in STAGING_TARGETS.items():
        out = F.when(dataset == ds, F.lit(target.table)) if out is None else out.when(dataset == ds, F.lit(target.table))
    return out


def width_of(dataset: Column) -> Column:
    """How many business columns the dataset's staging table has."""
    out = None
    for ds, target in STAGING_TARGETS.items():
        w = F.lit(len(target.columns))
        out = F.when(dataset == ds, w) if out is None else out.when(dataset == ds, w)
    return out


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line of landed ``.csv`` files as positional text fields.

    ``n_fields`` is the number of fields on the line; ``f1``..``f4`` are the
    first four, NULL where absent.
    """
    data = lines.filter(is_landed_csv() & is_data_line())
    parsed = data.withColumn("__fields", csv_fields("line"))
    return parsed.select(
        "file_path",
        "line_no",
        F.size("__fields").cast("int").alias("n_fields"),
        *[F.get(F.col("__fields"), i).alias(f"f{i + 1}") for i in range(MAX_FIELDS)],
    )


def route_files(lines: DataFrame) -> DataFrame:
    """One row per landed file: its dataset, whether it loads, its target table
    and how many data lines it holds.  Names match exactly, case included."""
    files = lines.groupBy("file_path").agg(
        F.count(F.when(is_data_line(), 1)).cast("bigint").alias("data_lines")
    )
    dataset = dataset_of("file_path")
    accepted = is_landed_csv() & target_of(dataset).isNotNull()
    return files.select(
        "file_path",
        dataset.alias("dataset"),
        accepted.alias("accepted"),
        F.when(accepted, target_of(dataset)).alias("target"),
        "data_lines",
    )


def ragged_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their file's header line.

    The header is joined back on the file path; adaptive execution broadcasts
    the header side (one row per file) or splits a very large file's lines.
    """
    csv_lines = lines.filter(is_landed_csv())
    headers = csv_lines.filter(F.col("line_no") == 1).select(
        "file_path", F.size(csv_fields("line")).cast("int").alias("expected")
    )
    data = csv_lines.filter(is_data_line()).select(
        "file_path", "line_no", "line", F.size(csv_fields("line")).cast("int").alias("found")
    )
    joined = data.join(headers, "file_path")
    return joined.filter(F.col("found") != F.col("expected")).select(
        "file_path", "line_no", "expected", "found", "line"
    )


def staged_filenames(staging: dict[str, DataFrame]) -> DataFrame:
    """Every distinct filename already present in any staging table."""
    out = None
    for df in staging.values():
        names = df.select("filename")
        out = names if out is None else out.unionByName(names)
    return out.distinct()


def cleanup_candidates(lines: DataFrame, staging: dict[str, DataFrame]) -> DataFrame:
    """Landed files that may be removed because their exact path was ingested."""
    files = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.max("landed_at").alias("last_landed")
    )
    ingested = staged_filenames(staging).select(F.col("filename").alias("file_path"), F.lit(True).alias("hit"))
    joined = files.join(ingested, "file_path", "left")
    is_ingested = F.coalesce(F.col("hit"), F.lit(False))
    return joined.select(
        "file_path",
        is_ingested.alias("ingested"),
        (~is_landed_csv()).alias("stray"),
        is_ingested.alias("removable"),
        "lines",
        "last_landed",
    )
