"""Shared streaming utilities: checkpointed startup, deduplication and running sums."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from effectframe.sources.store import TableStore
from effectframe.streaming.keyed_state import pre_deduplicate

# State for every scrape does not fit in memory, so use RocksDB unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Serialize startup so one stream cannot unset the defaults while another is starting.
_STREAM_START_LOCK = threading.Lock()


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    store: TableStore,
    job_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` per micro-batch, checkpointing in the store under ``job_name``.

    ``trigger_interval`` is a processing-time interval such as ``"5 minutes"``. Without one, the query
    processes all available data and then stops. The last batch may be replayed after a restart.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _STREAM_START_LOCK, _session_defaults(stream.sparkSession, _STATE_DEFAULTS):
        return writer.start(checkpointLocation=f"{store.root}/_progress/{job_name}")


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per integer ``key`` in the batch where it first appears, however late duplicates arrive.

    Only the keys are kept in state.
    """
    return pre_deduplicate(stream, key).dropDuplicates([key])


def update_running_sums(
    store: TableStore, name: str, sums: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Add a batch's ``sums`` to the running totals grouped by ``keys`` and return the updated totals.

    Batches alternate between two partitions, so a replayed batch can still read the previous totals.
    """
    sums_store = TableStore(store.spark, f"{store.root}/_progress/sums")
    zero = F.lit(0)
    if batch_id > 0:
        measure_types = {
            column: data_type for column, data_type in sums.dtypes if column not in keys
        }
        agg_exprs = (
            F.sum(column).cast(data_type).alias(column)
            for column, data_type in measure_types.items()
        )
        sums = (
            sums_store.read(name, (batch_id - 1) % 2)
            .unionByName(sums)
            .groupBy(*keys)
            .agg(*agg_exprs)
        )
        sums = sums.filter(F.greatest(zero, *map(F.abs, measure_types)) > zero)
    return sums_store.write_part(name, batch_id % 2, sums)


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys while a stream starts and clones the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
