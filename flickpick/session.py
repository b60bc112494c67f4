"""Spark session helpers shared by jobs and command-line entry points."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "flickpick", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution stays on so joins re-plan at runtime and skewed
    partitions are split; timestamps are UTC so epoch seconds map to instants.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared, reliable folder the cluster names for checkpoints.

    Jobs write lineage cuts, streaming checkpoints and intermediate tables under
    it. It must be set by whoever owns the session (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``); nothing here falls back to a local path.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found and sc.master.startswith("local"):
        # A single-machine session has no shared storage to name: its own
        # scratch folder is as reliable as the process itself.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flickpick-checkpoints-"))
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a shared folder before running this job")
    return found.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


# Rows that one task sorts or groups in well under 1 GB.
ROWS_PER_PARTITION = 2_500_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """df partitioned by keys, given its number of rows: into more partitions than usual if a task would get too many."""
    parts = -(-rows // ROWS_PER_PARTITION)
    return df.repartition(parts, *keys) if parts > shuffle_partitions(df.sparkSession) else df.repartition(*keys)


_SHIPPED: dict[str, str] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Operators that run NumPy kernels inside tasks (``mapInArrow``) pickle
    references to functions of this package. When the package is not installed
    on the executors, a zip of it is added with ``addPyFile``, the standard way
    to ship Python code with a job.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="flickpick-pkg-"), "flickpick.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(out)
    _SHIPPED[app] = out
