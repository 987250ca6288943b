"""Session-level helpers: the shared work folder and read settings."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _context(spark: SparkSession):
    """The SparkContext of a classic session; ``None`` on Spark Connect, which has none."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and intermediate tables.

    The folder comes from ``spark.checkpoint.dir``.  Only a local-mode session
    without it (a laptop run or a test) gets a fresh local folder; on a cluster
    a machine-local folder would not be shared, so the setting is required.
    """
    sc = _context(spark)
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path and sc is not None:
        path = sc.getCheckpointDir()
    if not path:
        if sc is None or not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="starforge-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/starforge/{name}/{uuid.uuid4().hex}"


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new shared folder for the intermediate tables of one run, removed when the block ends.

    What is returned from the block must not read from it any more.
    """
    folder = run_dir(spark, name)
    try:
        yield folder
    finally:
        if _context(spark) is not None:
            path, store = _path_and_store(spark, folder)
            store.delete(path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let every finished write or query give its shuffle files back at once, not when the driver collects garbage.

    For jobs of many steps that store what the next one reads; the session's setting is restored.
    """
    old = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, old)


def computed(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the shared folder, for a table that several jobs of one run read."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it from there, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _path_and_store(spark: SparkSession, path: str) -> tuple:
    """The path and its file system as Spark itself reaches them, whatever kind of store it is."""
    sc = spark.sparkContext
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(sc._jsc.hadoopConfiguration())


def find_files(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """Path and time of change of every file or folder that fits the pattern; ``*`` stands for one name."""
    path, store = _path_and_store(spark, pattern)
    return [(f.getPath().toString(), f.getModificationTime()) for f in store.globStatus(path) or []]


def table_path(root: str, name: str) -> str:
    """Path of raw table ``name`` stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def default_parallelism(spark: SparkSession) -> int:
    """Number of shuffle partitions the session plans with."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
