"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "ciflow") -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UI off, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The folder for intermediate tables, stream checkpoints and job outputs.

    It is the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so
    that written intermediates survive the loss of any executor.  Only a local
    session without that setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ciflow-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor shares")
    return sc.getCheckpointDir()


# Folders named by fresh_dir since the innermost scratch block began, if there is one.
_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under :func:`work_root`."""
    path = f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    made = _scratch.get()
    if made is not None:
        made.append(path)
    return path


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Deletes at its end every folder that :func:`fresh_dir` named inside the block.

    For steps that write their result before they end: their intermediate
    tables are of no use afterwards.
    """
    made: list[str] = []
    token = _scratch.set(made)
    try:
        yield
    finally:
        _scratch.reset(token)
        delete_folders(spark, made)


def delete_folders(spark: SparkSession, paths: list[str]) -> None:
    """Deletes folders that :func:`fresh_dir` named, in whatever store the work folder is."""
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
