"""Session helpers: UTC semantics, reliable checkpoints, a local builder for jobs and tests."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """All lead timestamps are UTC instants; calendar functions must see them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``;
    only a local-mode session without one gets a fresh private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadpulse-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ranking jobs")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the checkpoint folder and cut its lineage.

    Used where later steps depend on the physical layout of a stage (partition ids,
    row positions) so that a recomputation after a lost executor sees the same rows.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Jobs that run at the same time: enough to fill the pauses between the short stages of a fit.
AT_ONCE = 4


def side_by_side(*jobs: Callable, at_once: int = AT_ONCE) -> list:
    """Run jobs that don't need each other at the same time; their results in the same order.

    A fit is many short stages with pauses on the driver, in which the stages of another can run.
    """
    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(inheritable_thread_target(SparkSession.active())(job)) for job in jobs]
        return [job.result() for job in running]


#: Rows of leads that one task of an iterative fit reads.
ROWS_PER_TASK = 200_000


def even_tasks(spark: SparkSession, rows: int) -> int:
    """Partitions for an iterative fit over so many rows: one for each task that can run at once,
    and more if there are many rows."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def spread(df: DataFrame, key: str = "lead_id") -> DataFrame:
    """Deal rows evenly over at least as many partitions as tasks can run at once.

    Joins and aggregates leave rows of a few megabytes in two or three partitions, which an
    iterative fit would then read in two or three tasks, time after time. Their count follows
    the rows, not the session's shuffle partitions, as every step of a fit starts all tasks.
    """
    df = reliable_checkpoint(df)
    return reliable_checkpoint(df.repartition(even_tasks(df.sparkSession, df.count()), key))


def local_session(app: str = "leadpulse", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_parquet(spark: SparkSession, reader, path: str):
    """Streaming Parquet source over a table folder, or over one table file (its folder
    filtered to that file name)."""
    if is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)
