"""File-based table storage, where each table is a plain directory that any tool can read.

Rewriting a table replaces it using Spark's overwrite mode. The store tracks the directories it
created and refuses to overwrite any others. A table supports one writer at a time and is treated
as missing while a write is incomplete, so an interrupted job can simply be rerun.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from effectframe.settings import get_shared_dir

_COMPLETE = "_SUCCESS"
_OWN_TABLES = "_tables"
_PART = "stream_part"
_CONCURRENT_WRITES = 8

# Thread-local Spark property that holds the directory of the innermost ``scratch_scope``.
_SCRATCH_SCOPE_KEY = "effectframe.scratchScope"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DerivedTable:
    """A table built from the materialized output of the ``source`` table."""

    source: str
    build: Callable[[DataFrame], DataFrame]


TableRecipe = Callable[[], DataFrame] | DerivedTable


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path, which PySpark does not wrap."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, on any file system that Spark can read."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def new_scratch_path(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the session's shared directory, under the current ``scratch_scope`` if any."""
    parent_dir = (
        spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY)
        or f"{get_shared_dir(spark).rstrip('/')}/effectframe"
    )
    return f"{parent_dir}/{job_name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Put this thread's scratch tables in a temporary directory that is deleted on exit.

    DataFrames returned by the library may read scratch tables, so write or collect them inside the block.
    """
    sc = spark.sparkContext
    scope_dir = new_scratch_path(spark, "scope")
    outer_scope_dir = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    sc.setLocalProperty(_SCRATCH_SCOPE_KEY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope_dir)
        file_system, hadoop_path = resolve_hadoop_path(spark, scope_dir)
        file_system.delete(hadoop_path, True)


class TableStore:
    """Read and write named tables under a root directory on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, job_name: str) -> TableStore:
        """Create an empty store for a single job run in the session's shared directory."""
        return cls(spark, new_scratch_path(spark, job_name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a Parquet table with ``df`` and return the written table. ``df`` may read from that table."""
        if self.exists(name) and self._is_read_by(name, df):
            df = TableStore.scratch(self.spark, "rewrite").write(name, df)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        path = self.replace(name, writer.partitionBy(*partition_by).parquet)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, tables: Mapping[str, TableRecipe]) -> dict[str, DataFrame]:
        """Build and write tables concurrently so that small stages share the cluster.

        A ``DerivedTable`` waits for its source, which must precede it in ``tables``.
        """
        futures: dict[str, Future[DataFrame]] = {}

        def build_and_write(
            name: str, build: Callable[..., DataFrame], *sources: Future[DataFrame]
        ) -> DataFrame:
            self.spark.sparkContext.setJobDescription(f"Write {name}")
            return self.write(name, build(*(source.result() for source in sources)))

        with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            for name, recipe in tables.items():
                build_args = (
                    (recipe.build, futures[recipe.source])
                    if isinstance(recipe, DerivedTable)
                    else (recipe,)
                )
                # Each write gets its own copy of the caller's job group and scheduler pool.
                futures[name] = pool.submit(
                    inheritable_thread_target(self.spark)(build_and_write),
                    name,
                    *build_args,
                )
        return {name: future.result() for name, future in futures.items()}

    def replace(
        self, name: str, write_fn: Callable[[str], None], part: int | None = None
    ) -> str:
        """Call ``write_fn`` to overwrite a table or one of its numbered partitions, and return the output path."""
        path = self._path(name, part)
        ownership_marker = f"{self.root}/{_OWN_TABLES}/{name}"
        if not path_exists(self.spark, ownership_marker):
            if path_exists(self.spark, self._path(name)):
                raise FileExistsError(
                    f"{self._path(name)} was not written by this library, and is left as it is."
                )
            self._touch(ownership_marker)
        write_fn(path)
        self._touch(f"{path}/{_COMPLETE}")
        _log.info("Wrote %s", path)
        return path

    def write_part(self, name: str, part: int, df: DataFrame) -> DataFrame:
        """Overwrite one numbered partition. Streams use the batch ID as ``part``, which makes replays idempotent."""
        path = self.replace(name, df.write.mode("overwrite").parquet, part)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str, part: int | None = None) -> DataFrame:
        """Read a Parquet table or one of its numbered partitions."""
        return self.spark.read.parquet(self.complete_path(name, part)).drop(_PART)

    def exists(self, name: str, part: int | None = None) -> bool:
        """Return whether a table or partition has a success marker. A table also exists if its partition 0 does."""
        parts = [None, 0] if part is None else [part]
        return any(
            path_exists(self.spark, f"{self._path(name, part_no)}/{_COMPLETE}")
            for part_no in parts
        )

    def complete_path(self, name: str, part: int | None = None) -> str:
        """Return the path of a table or partition, raising if it is missing or incomplete."""
        if not self.exists(name, part):
            raise FileNotFoundError(f"No complete table at {self._path(name, part)}.")
        return self._path(name, part)

    def _path(self, name: str, part: int | None = None) -> str:
        if not re.fullmatch(r"[A-Za-z]\w*", name):
            raise ValueError(
                f"A table's name is a letter followed by letters, digits and underscores, not {name!r}."
            )
        return (
            f"{self.root}/{name}"
            if part is None
            else f"{self.root}/{name}/{_PART}={part}"
        )

    def _is_read_by(self, name: str, df: DataFrame) -> bool:
        # A path has many equivalent forms, so treat any input directory with this name as the table.
        return any(f"/{name}/" in unquote(file) for file in df.inputFiles())

    def _touch(self, path: str) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
        file_system.createNewFile(hadoop_path)
