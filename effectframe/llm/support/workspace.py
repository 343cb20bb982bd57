"""Checkpoint intermediate tables to shared storage so that they survive executor loss."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from effectframe.settings import get_shuffle_partitions
from effectframe.sources.store import resolve_hadoop_path, new_scratch_path

_WRITE_CONF = {
    # Shuffle files are never read again once a table is written, so Spark can clean them up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Texts are processed in small chunks, so larger batches would only waste memory in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}

# When both are enabled, AQE coalesces small shuffle partitions automatically.
_AQE_COALESCE_CONF_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_ROWS_PER_FILE = 4_000_000

# Per session: the number of active writes, and the original config to restore when they finish.
_active_writes: Counter[SparkSession] = Counter()
_saved_conf: dict[SparkSession, dict[str, str]] = {}
_conf_lock = threading.Lock()


class Workspace:
    """A directory for the tables of one operator run, created under the session's shared scratch directory.

    Writing a table truncates its lineage, so losing an executor only affects the current step. Exiting
    the ``with`` block deletes the tables written by ``store``. Tables written by ``keep`` are retained because
    the operator's output DataFrame reads them; wrap its use in a ``scratch_scope`` to delete those too.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, job)
        self._numbers = count()
        self._n_files: int | None = None

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, steps_path = resolve_hadoop_path(
            self._spark, f"{self._folder}/steps"
        )
        file_system.delete(steps_path, True)

    def expect_rows(self, n_rows: int) -> None:
        """Set the estimated row count of the largest upcoming table, to avoid writing many small files.

        Without AQE partition coalescing, Spark writes one file per shuffle partition, however small.
        In that case the output is repartitioned evenly into fewer files (at least one per core) if that
        more than halves the file count. Large tables and sessions with coalescing skip this extra shuffle.
        """
        aqe_coalesces = all(
            self._spark.conf.get(key).lower() == "true"
            for key in _AQE_COALESCE_CONF_KEYS
        )
        n_files = max(
            self._spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_FILE
        )
        self._n_files = (
            None
            if aqe_coalesces or 2 * n_files >= get_shuffle_partitions(self._spark)
            else n_files
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Write an intermediate table that is deleted on exit, and return a DataFrame that reads it."""
        return self._write(df, "steps")

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a result table that is retained after exit, and return a DataFrame that reads it."""
        return self._write(df, "results")

    def _write(self, df: DataFrame, subdir: str) -> DataFrame:
        path = f"{self._folder}/{subdir}/{next(self._numbers)}"
        output_df = df.repartition(self._n_files) if self._n_files else df
        with _override_write_conf(self._spark):
            output_df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)


@contextmanager
def _override_write_conf(spark: SparkSession) -> Iterator[None]:
    """Apply ``_WRITE_CONF``, restoring the original config when the session's last concurrent write finishes."""
    with _conf_lock:
        if not _active_writes[spark]:
            _saved_conf[spark] = _swap_conf(spark, _WRITE_CONF)
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                _swap_conf(spark, _saved_conf.pop(spark))


def _swap_conf(spark: SparkSession, conf: dict[str, str]) -> dict[str, str]:
    previous_conf = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    return previous_conf
