"""Loading landed files into staging, and the landing-area reports.

The landing area is read as a line log (``file_path, line_no, line,
landed_at``).  A file loads when its path ends exactly in ``.csv``, its first
folder names a known dataset, and the exact path is in no staging table yet.
Every data line becomes one staged row: fields bind by position to the
target's business columns, missing ones NULL, extra ones dropped, nothing
trimmed.  Rows whose ``family_id`` field is not a whole number are kept in a
quarantine instead of staging.

Loading is incremental and restartable.  Each run is one batch with an id:

1. the files of the batch are recorded first (the intent);
2. their lines are written to the batch's own partition, replacing whatever a
   failed earlier attempt of the same batch left there, and from them the six
   typed staging tables (``family_id`` as a whole number) and the quarantine;
3. the batch is committed.

A run that finds an intent without a commit redoes exactly those files, so no
file is loaded twice or split between runs, and a run with no new file
appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbers import integer_text
from strata.operators.dedup import dataset_of
from strata.session import new_run_dir, read_state, read_table, run_side_by_side, state_dir
from strata.sources.landing import (
    MAX_FIELDS,
    STAGING_TABLES,
    STAGING_TARGETS,
    cleanup_candidates,
    is_landed_csv,
    land_csv,
    parse_lines,
    ragged_lines,
    read_landed_csv,
    route_files,
    staged_filenames,
    target_of,
    width_of,
)

OUTPUT_COLUMNS = ["target", "filename", "line_no", "f1", "f2", "f3", "f4", "editor", "modify_date"]
ROWS_SCHEMA = (
    "target string, dataset string, filename string, line_no bigint, f1 string, f2 string, f3 string, f4 string,"
    " bad_field string, editor string, modify_date timestamp, batch_id int"
)


def bad_integer_field() -> F.Column:
    """Name of the first field that must be a whole number but is not."""
    out = None
    for ds, target in STAGING_TARGETS.items():
        for col in target.integer_columns:
            pos = target.columns.index(col)
            field = F.col(f"f{pos + 1}")
            bad = (F.col("dataset") == ds) & field.isNotNull() & integer_text(field).isNull()
            out = F.when(bad, F.lit(col)) if out is None else out.when(bad, F.lit(col))
    return out


def staged_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The staged rows of the given files: target, position fields and a
    ``bad_field`` naming a failed whole-number field (NULL when fine)."""
    chosen = lines.join(files.select("file_path"), "file_path", "left_semi")
    parsed = parse_lines(chosen).withColumn("dataset", dataset_of("file_path"))
    width = width_of(F.col("dataset"))
    fields = [F.when(F.lit(i + 1) <= width, F.col(f"f{i + 1}")).alias(f"f{i + 1}") for i in range(MAX_FIELDS)]
    rows = parsed.select(
        target_of(F.col("dataset")).alias("target"), "dataset", F.col("file_path").alias("filename"), "line_no", *fields
    )
    return rows.withColumn("bad_field", bad_integer_field())


def typed_staging(rows: DataFrame, table: str) -> DataFrame:
    """The staged lines of one table as its typed business columns plus audit columns."""
    target = next(t for t in STAGING_TARGETS.values() if t.table == table)
    cols = []
    for i, name in enumerate(target.columns):
        field = F.col(f"f{i + 1}")
        cols.append((integer_text(field) if name in target.integer_columns else field).alias(name))
    kept = rows.filter((F.col("target") == table) & F.col("bad_field").isNull())
    return kept.select(*cols, "filename", "editor", "modify_date", "batch_id")


def write_staging_tables(batch_rows: DataFrame, root: str) -> None:
    """Append one batch's lines to the six staging tables and the quarantine.

    Each table gets the batch's own partition (dynamic overwrite), so a redone
    batch replaces what a failed attempt wrote.  The seven writes read the
    batch's stored lines and run side by side.
    """

    def write(df: DataFrame, path: str) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    quarantined = batch_rows.filter(F.col("bad_field").isNotNull()).select(*OUTPUT_COLUMNS, "bad_field", "batch_id")
    tasks = [lambda t=t: write(typed_staging(batch_rows, t), f"{root}/staging/{t}") for t in STAGING_TABLES]
    tasks.append(lambda: write(quarantined, f"{root}/quarantine"))
    run_side_by_side(tasks)


def read_staging_table(spark: SparkSession, root: str, table: str, batch: int | None = None) -> DataFrame:
    """A staging table written by the loader, or one batch of it (empty when nothing was staged)."""
    target = next(t for t in STAGING_TARGETS.values() if t.table == table)
    schema = ", ".join(
        [f"`{c}` {'bigint' if c in target.integer_columns else 'string'}" for c in target.columns]
        + ["filename string", "editor string", "modify_date timestamp"]
    )
    if batch is None:
        return read_state(spark, f"{root}/staging/{table}", schema)
    return read_state(spark, f"{root}/staging/{table}", f"{schema}, batch_id int").filter(F.col("batch_id") == batch).drop("batch_id")


class LineIngestor:
    """Restartable loading of the line log into staging, with its state in ``root``.

    ``root`` holds ``rows`` (every loaded line, partitioned by batch),
    ``staging/<table>`` (the six typed staging tables), ``quarantine``,
    ``intents`` (the files of each batch) and ``commits``.  ``known`` are the
    staging tables that already exist; paths found there never load again.
    """

    def __init__(self, spark: SparkSession, root: str, known: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.known = known or {}

    # -- state
    def _ids(self, name: str) -> list[int]:
        rows = read_state(self.spark, f"{self.root}/{name}", "batch_id int").distinct().collect()
        return sorted(int(r.batch_id) for r in rows)

    def _intents(self) -> DataFrame:
        return read_state(self.spark, f"{self.root}/intents", "file_path string, batch_id int")

    def _write_partition(self, df: DataFrame, name: str) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.root}/{name}")
        )

    def pending_files(self, lines: DataFrame) -> DataFrame:
        """Accepted files whose exact path is neither staged nor in a batch.

        One aggregation of the line log lists the files and their landing time.
        """
        files = (
            lines.groupBy("file_path")
            .agg(F.min("landed_at").alias("landed_at"))
            .filter(is_landed_csv() & target_of(dataset_of("file_path")).isNotNull())
        )
        if self.known:
            files = files.join(
                staged_filenames(self.known).withColumnRenamed("filename", "file_path"), "file_path", "left_anti"
            )
        return files.join(self._intents().select("file_path"), "file_path", "left_anti")

    # -- one run
    def run(self, lines: DataFrame, max_files: int | None = None) -> int | None:
        """Load one batch of new files; return its id, or None when idle."""
        committed = set(self._ids("commits"))
        planned = self._ids("intents")
        open_batch = next((b for b in planned if b not in committed), None)
        if open_batch is not None:
            batch = open_batch
            files = self._intents().filter(F.col("batch_id") == batch).select("file_path")
        else:
            batch = (max(planned) + 1) if planned else 0
            pending = self.pending_files(lines).orderBy("landed_at", "file_path")
            if max_files is not None:
                pending = pending.limit(max_files)
            files = pending.select("file_path")
            if files.isEmpty():
                return None
            self._write_partition(files.withColumn("batch_id", F.lit(batch)), "intents")
            files = self._intents().filter(F.col("batch_id") == batch).select("file_path")
        rows = staged_rows(lines, files).withColumns(
            {"editor": F.current_user(), "modify_date": F.current_timestamp(), "batch_id": F.lit(batch)}
        )
        self._write_partition(rows, "rows")
        write_staging_tables(read_state(self.spark, f"{self.root}/rows", ROWS_SCHEMA).filter(F.col("batch_id") == batch), self.root)
        self._write_partition(
            self.spark.range(1).select(F.lit(batch).alias("batch_id"), F.current_timestamp().alias("committed_at")),
            "commits",
        )
        return batch

    # -- reading the result
    def rows(self, batches: list[int] | None = None) -> DataFrame:
        """Loaded lines (all batches, or the given ones) in the output layout."""
        df = read_state(self.spark, f"{self.root}/rows", ROWS_SCHEMA)
        if batches is not None:
            df = df.filter(F.col("batch_id").isin(*batches))
        return df.select(*OUTPUT_COLUMNS)

    def committed(self) -> list[int]:
        """Numbers of the batches that are loaded completely."""
        return self._ids("commits")

    def staging_table(self, table: str, batch: int | None = None) -> DataFrame:
        """Rows appended to one staging table (by one batch), typed, with the audit columns."""
        return read_staging_table(self.spark, self.root, table, batch)

    def quarantine(self) -> DataFrame:
        """Lines kept out of staging because a whole-number field failed."""
        schema = ", ".join(c for c in ROWS_SCHEMA.split(", ") if not c.startswith("dataset"))
        return read_state(self.spark, f"{self.root}/quarantine", schema).select(*OUTPUT_COLUMNS, "bad_field")


# ---------------------------------------------------------------- CSV round trip


def landing_roundtrip(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """Write ``item_name, category_name`` as landed CSV with a header and read
    the files back by position."""
    land_csv(links, folder, ("item", "category"), ("item_name", "category_name"), partition_col=None)
    back = read_landed_csv(spark, folder, ["item_name", "category_name"])
    return back.select("item_name", "category_name")


# ---------------------------------------------------------------- jobs over a folder


def known_staging(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The existing staging tables of a folder."""
    return {t: read_table(spark, root, t) for t in STAGING_TABLES}


def positional_parse_job(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of landed .csv files as positional text fields."""
    return parse_lines(read_table(spark, root, "landed_lines"))


def route_landed_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file with its dataset, staging table and data line count."""
    return route_files(read_table(spark, root, "landed_lines"))


def ragged_line_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed data lines whose field count differs from their file's header."""
    return ragged_lines(read_table(spark, root, "landed_lines"))


def landing_cleanup_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose exact path is already staged, and stray files."""
    return cleanup_candidates(read_table(spark, root, "landed_lines"), known_staging(spark, root))


def landing_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    folder = f"{new_run_dir(spark, 'landing-roundtrip')}/item_categories"
    return landing_roundtrip(spark, read_table(spark, root, "stg_item_categories"), folder)


def ingest_landed_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every new landed file in one run and return the loaded lines."""
    ingestor = LineIngestor(spark, state_dir(spark, "ingest"), known_staging(spark, root))
    batch = ingestor.run(read_table(spark, root, "landed_lines"))
    return ingestor.rows([] if batch is None else [batch])


def ingest_restart_job(spark: SparkSession, root: str) -> DataFrame:
    """Load in three runs over one state folder: a first run stopped after two
    files, a restart that loads the rest, and an idle run."""
    state = new_run_dir(spark, "ingest-restart")
    lines = read_table(spark, root, "landed_lines")
    LineIngestor(spark, state, known_staging(spark, root)).run(lines, max_files=2)
    LineIngestor(spark, state, known_staging(spark, root)).run(lines)
    idle = LineIngestor(spark, state, known_staging(spark, root)).run(lines)
    if idle is not None:
        raise RuntimeError(f"an idle run loaded batch {idle}")
    return LineIngestor(spark, state).rows()
