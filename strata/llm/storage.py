"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from strata.session import new_run_dir

#: Bytes handed to Python at once, about.
BATCH_BYTES = 8 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder on shared storage and read it back.

    This cuts the lineage: later steps read the files instead of recomputing
    ``df``, also after executors were lost.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, but the folder written here is removed at the end of the block."""
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def bound_batches(spark: SparkSession) -> None:
    """Let this session hand texts to Python a few megabytes at a time.

    By default a batch may hold 64 MB, which each Python worker then keeps several times over.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
