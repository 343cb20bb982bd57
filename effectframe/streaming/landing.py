"""Incrementally ingest scraped CSV files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from effectframe.functions.literals import create_literal_df
from effectframe.sales.staging import CHART_CSV, TARGET, clean
from effectframe.sources.csv_lines import (
    BLANK,
    HEADER,
    LINE,
    MALFORMED_KINDS,
    NO_NAME,
    RECORD,
    CsvLayout,
    select_rejected_lines,
)
from effectframe.sources.store import TableStore
from effectframe.streaming.runner import start

# Output tables for parsed lines and per-file counts. Every micro-batch adds one partition to each.
LINES = "landed_lines"
LOAD_COUNTS = "landed_counts"

_KINDS_BY_COUNT_COLUMN = {
    "n_headers": [HEADER],
    "n_nameless": [NO_NAME],
    "n_loaded": [RECORD],
    "n_malformed": MALFORMED_KINDS,
}


def load_landing_files(
    lines: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
    layout: CsvLayout = CHART_CSV,
) -> StreamingQuery:
    """Start a stream that parses each line once, cleans valid records, and writes the lines and per-file counts."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = store.write_part(
            LINES,
            batch_id,
            clean(layout.parse(batch_df).filter(F.col("kind") != BLANK)),
        )
        store.write_part(LOAD_COUNTS, batch_id, _count_outcomes(parsed_df))

    return start(
        lines.select("file_name", LINE), write_batch, store, LINES, trigger_interval
    )


def read_landed_records(store: TableStore) -> DataFrame:
    """Return the staged records loaded so far, with their ``file_name``."""
    return (
        store.read(LINES).filter(F.col("kind") == RECORD).drop(LINE, "kind", "n_fields")
    )


def read_quarantined_lines(store: TableStore) -> DataFrame:
    """Return the rejected lines with their ``file_name`` and ``reason``."""
    return select_rejected_lines(store.read(LINES))


def read_load_report(store: TableStore) -> DataFrame:
    """Return per-file counts of header, nameless, loaded and malformed lines, plus total sales loaded."""
    if not store.exists(LOAD_COUNTS):
        return _count_outcomes(
            create_literal_df(
                store.spark, [], f"file_name string, kind string, {TARGET} double"
            )
        )
    counts = store.read(LOAD_COUNTS)
    return counts.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in [*_KINDS_BY_COUNT_COLUMN, "na_total"])
    )


def _count_outcomes(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.groupBy("file_name").agg(
        *(
            F.count_if(F.col("kind").isin(*kinds)).alias(name)
            for name, kinds in _KINDS_BY_COUNT_COLUMN.items()
        ),
        F.zeroifnull(F.sum(TARGET)).alias("na_total"),
    )
