"""Session settings and per-run working folders.

Jobs that write intermediate or final datasets put them under the folder that
the cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so checkpoints and written tables survive the loss of any executor.
Only a local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Iterative jobs checkpoint every round; let Spark delete checkpoint files
    # once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "tidewater", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs assume (UTC, AQE, ANSI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the session; a local-mode session without one gets a fresh
    temporary folder so that tests and single-machine runs work unchanged.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tidewater-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of one job, below the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/work/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with Python's os module."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def unique_name(prefix: str) -> str:
    """A catalog-safe unique name for tables, views, databases and stream queries."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


_written: set[str] = set()


def note_written(path: str) -> str:
    """Remember a folder that this process is about to write, so that it may remove it later."""
    _written.add(path)
    return path


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process wrote; any other is left alone."""
    if path in _written:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
        _written.discard(path)


def work_database(spark: SparkSession, label: str) -> str:
    """A new catalog database whose managed tables live in this run's work folder."""
    name = unique_name(label)
    location = work_dir(spark, f"{label}-db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


@contextlib.contextmanager
def utc(spark: SparkSession):
    """Analyze the DataFrames built inside the block with the session time zone set to UTC.

    Time-zone-aware expressions take their zone when a DataFrame is built, so
    plans built here read and print wall-clock times as UTC however the
    session is configured afterwards; the caller's setting is restored.
    """
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def materialize(df, label: str):
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Like ``checkpoint()`` this cuts the lineage and survives executor loss, and
    the result is a plain file relation, so nothing of the old plan (such as
    inferred constraints) is carried into loops that join a table with itself.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, label)
    with shuffles_removed(spark):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextlib.contextmanager
def materialized(df, label: str):
    """Like :func:`materialize`, for a table that only the block needs: its files are removed after it."""
    spark, path = df.sparkSession, note_written(work_dir(df.sparkSession, label))
    try:
        with shuffles_removed(spark):
            df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        remove_written(spark, path)


@contextlib.contextmanager
def shuffles_removed(spark: SparkSession):
    """Let Spark delete the shuffle files of each query run inside the block as soon as it ends.

    By default they stay until the JVM collects its garbage, so the steps of a
    long job add up on the executors' disks.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, previous)


@contextlib.contextmanager
def short_batches(spark: SparkSession, rows: int):
    """Let queries run inside the block read Parquet files and feed Python workers in batches of ``rows`` rows.

    Spark counts a batch by its rows, whatever their size, and holds several at once, so long rows need short batches.
    """
    settings = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")
    previous = [spark.conf.get(s) for s in settings]
    for setting in settings:
        spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        for setting, value in zip(settings, previous):
            spark.conf.set(setting, value)
