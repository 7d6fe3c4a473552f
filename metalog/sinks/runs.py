"""Run folders: write-once outputs published by an append-only marker.

A job never deletes or overwrites a folder it was given. Each run writes into a
fresh folder ``{root}/runs/{run_id}`` and, only after Spark has committed it,
appends a one-line marker under ``{root}/_published``. Readers resolve the
newest published run, so a new run replaces the previous output as a whole,
atomically; a run stopped half-way is never published and its partial folder is
simply superseded by the rerun. Run ids sort by time.

Output roots default to a shared folder the session names: the
``spark.metalog.outputRoot`` setting, else ``spark.checkpoint.dir``, else the
SQL warehouse directory.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_ROOT_CONF = "spark.metalog.outputRoot"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_run_id() -> str:
    now = time.time_ns()  # read once, so that ids sort by time across a second's end
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9)) + f"{now % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/metalog"


def job_root(spark: SparkSession, job: str) -> str:
    return f"{output_root(spark)}/{job}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's ``spark.checkpoint.dir``; only when none is set, one under the output root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or f"{output_root(spark)}/_checkpoints")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a job's shuffle files when it ends, as its rows are read back from storage.

    Otherwise they stay on the executors' disks until the garbage collector runs on the driver.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def run_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}"


def publish(spark: SparkSession, root: str, run_id: str) -> None:
    """Append the marker that makes ``run_id`` the current output of ``root``."""
    marker = spark.createDataFrame([(run_id, run_path(root, run_id))], "run_id string, path string")
    marker.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_published")


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Path of the newest published run of ``root``, or None before the first one."""
    try:
        markers = spark.read.schema("run_id string, path string").json(f"{root.rstrip('/')}/_published")
        row = markers.agg(F.max(F.struct("run_id", "path")).alias("m")).first()
    except Exception as exc:  # the marker folder does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if row is None or row.m is None else row.m.path


def write_run(
    df: DataFrame,
    root: str,
    fmt: str,
    run_id: str | None = None,
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` as a new run of ``root`` in format ``fmt`` and publish it; return its path."""
    run_id = run_id or new_run_id()
    path = run_path(root, run_id)
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    with shuffles_freed(df.sparkSession):
        writer.save(path)
    publish(df.sparkSession, root, run_id)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once, store it as Parquet in the checkpoint folder, and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the rows only
    once (an unpersisted checkpoint computes them twice: once to count, once
    to save). The folder lives under the session's checkpoint directory, which
    on a cluster is shared storage.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/metalog-{label}-{uuid.uuid4().hex}"
    with shuffles_freed(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
