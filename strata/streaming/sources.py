"""Streaming reads of the source tables and the upsert-log sink.

Tables stored as ``<root>/<name>.parquet`` are read as file streams of their
folder restricted to that one name, so a table that grows by new files is
picked up file by file.

Results that change per key (a day's count, a request's outcome) are kept as
an upsert log: each micro-batch writes the keys it changed into its own
``batch_id`` partition (replacing that partition when the batch is re-run),
and the current table is the latest batch's row per key.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


#: Files older than this, next to the newest one seen, would be skipped without notice.
ANY_AGE = {"maxFileAge": "36500d"}


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A streaming read of ``<root>/<name>.parquet`` (a file or a folder)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.options(**ANY_AGE).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system it lives on."""
    try:
        jvm = spark.sparkContext._jvm
    except Exception:  # a Spark Connect session: only local paths can be checked here
        return os.path.isdir(path.removeprefix("file:"))
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def write_batch_partition(df: DataFrame, path: str, batch_id: int, within: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to its own partition, replacing a replay.

    ``within`` names leading partition columns, for several streams that
    share one table and count their batches separately.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*within, "batch_id")
        .parquet(path)
    )


def latest_by_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current rows of an upsert log: per key the row of the latest batch."""
    log = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn", "batch_id")


def trigger_of(every: str | None) -> dict[str, object]:
    """Trigger options: take what is there and stop, or look for more at an interval such as ``5 minutes``."""
    return {"processingTime": every} if every else {"availableNow": True}


def watch(queries: Sequence[StreamingQuery], between: Callable[[], object] | None = None, pause: float = 5.0, stop: threading.Event | None = None) -> None:
    """Keep queries running together until one fails, all end or ``stop`` is set.

    ``between`` is called after every pause.  Whatever ends the watch, also an
    interruption or a failure of ``between``, stops all queries; the first
    failure is raised.
    """
    stop = stop or threading.Event()
    try:
        while any(q.isActive for q in queries) and not stop.wait(pause):
            for query in queries:
                if query.exception() is not None:
                    raise RuntimeError(f"{query.name or query.id}: {query.exception()}")
            if between is not None:
                between()
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        run_available(query)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
