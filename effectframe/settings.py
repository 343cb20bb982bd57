"""Spark configuration read by the library, and recommended defaults for new sessions."""

from __future__ import annotations

import atexit
import shutil
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SMALL_TABLE_BYTES = "spark.effectframe.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 64 * 1024 * 1024


def create_session_builder(app_name: str) -> SparkSession.Builder:
    """Create a session builder tuned for fast query planning, with the web UI disabled. Using it is optional."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Capturing the Python call site of every column expression slows down plan construction.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A single report generates more classes than the default codegen cache size of 100.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Streaming queries clone the session. Sharing one class loader lets them reuse the compiled classes.
        .config("spark.sql.artifact.isolation.enabled", "false")
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables, which must be accessible to all executors.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint directory. If neither is set, a local session gets
    a temporary directory that is deleted on exit. Also configures the session for ``DataFrame.checkpoint``.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or current_checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="effectframe-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def get_small_table_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast or processed in a single task."""
    return int(spark.conf.get(SMALL_TABLE_BYTES, str(DEFAULT_SMALL_TABLE_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
