"""Session helpers: table loading, work folders and the session used by the CLI."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "strata") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive query execution re-plans joins and shuffle partition counts at
    run time from measured sizes, which is what keeps small dimension joins
    broadcast and skewed link tables split.  Streaming state lives in RocksDB,
    on local disk rather than the executor heap, so per-key state of the
    monitors can grow with the data.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # Local runs: a few partitions per core (streaming state keeps this count).
            cores = master[len("local[") : -1] if master.startswith("local[") else "1"
            n = (os.cpu_count() or 4) if cores in ("*", "") else int(cores.split(",")[0])
            builder = builder.config("spark.sql.shuffle.partitions", str(2 * n))
    return builder.getOrCreate()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the source tables stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job-owned tables.

    The folder comes from ``spark.checkpoint.dir``.  On a cluster that setting
    must name shared storage, since executors may be lost at any time and the
    written state has to outlive them.  Without the setting, a local session
    (a test or a laptop run) gets a fresh local folder; any other session
    fails rather than keep state on one machine's disk.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a Spark Connect session has no SparkContext
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to shared storage before running jobs that write") from None
        return root.rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to shared storage before running jobs that write")
        root = tempfile.mkdtemp(prefix="strata-ckpt-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the Hadoop file system it lives on."""
    try:
        jvm = spark.sparkContext._jvm
    except Exception:  # a Spark Connect session: only local paths can be checked here
        return os.path.exists(path.removeprefix("file:"))
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_state(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a job-owned table, none if nothing was written yet.

    Only a missing path counts as "nothing yet"; any other failure is raised,
    since taking it for an empty table would load everything again.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


#: Session setting that names a lasting folder for the state of restartable jobs.
STATE_SETTING = "strata.state.dir"


def state_dir(spark: SparkSession, label: str) -> str:
    """The folder in which a restartable job keeps its state.

    With ``strata.state.dir`` set, it is the same on every run, so the job
    resumes where it stopped and takes only what is new; each folder of tables
    needs a setting of its own.  Otherwise each run starts afresh.
    """
    root = spark.conf.get(STATE_SETTING, None)
    return f"{root.rstrip('/')}/{label}" if root else new_run_dir(spark, label)


def run_side_by_side(tasks: Iterable[Callable[[], object]], max_workers: int = 8) -> list:
    """Run independent driver-side steps (each submitting its own Spark jobs)
    from separate threads, so the scheduler can run their jobs together.
    Results come back in task order; the first failure is raised."""
    tasks = list(tasks)
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
