"""Read multiline CSV records while keeping large files splittable.

Spark's ``multiLine`` mode reads each file in a single task, because a task that starts mid-file cannot
tell whether it is inside quotes. However, a line's effect on the quote state depends only on that line:

* It *toggles* the state (``swaps``) if it opens a field when read from outside quotes; from inside, it closes one.
* It *resets* the state to outside if it leaves no field open in either case, which includes malformed quoting.
* Otherwise, for example when it has no quotes, it leaves the state unchanged.

A line therefore starts inside quotes if an odd number of toggles follows the last reset. This takes two
running counters, which each split computes locally and then offsets by the totals of the preceding splits.
Because of the resets, a stray quote corrupts one record rather than the rest of the file.

After its first reset a split needs no offset, so the task that reads it merges those records in a
streaming pass. Lines are shuffled only for multiline records that precede that reset or cross a
batch boundary.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effectframe.operators.joins import join_lookup
from effectframe.operators.snapshot import create_snapshot
from effectframe.sources.csv_files import SPLIT_COLUMNS, scan_lines
from effectframe.sources.csv_lines import LINE, has_unclosed_quote
from effectframe.sources.store import TableStore

# Pickle this module's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_RECORD_BYTES = 64 * 1024 * 1024

_SPLIT_KEY = SPLIT_COLUMNS[1:]
_LINE_ORDER = (*_SPLIT_KEY[1:], "line_no")
_SPAN_KEY = ["file_key", "span"]

_NO_RESET = -1
_SCANNED_LINES_SCHEMA = (
    f"file_key string, part_no int, byte_offset long, line_no long, {LINE} string, "
    "swaps boolean, n_swaps long, last_reset long, total long, final long"
)


def scan_records(
    spark: SparkSession, csv_dir: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read lines like ``scan_lines``, merging each record's lines into one row. Row order is not guaranteed.

    A record ends at a line feed outside quotes, and a trailing carriage return is stripped. It keeps
    the split and ``line_no`` of its first line. An unclosed field consumes all lines up to the next
    quote or the end of the file. If a record exceeds ``max_record_bytes``, its lines are returned
    individually with ``is_whole`` set to false.
    """
    lines_df = _with_spans(scan_lines(spark, csv_dir, separator="\n"), max_record_bytes)
    multiline_df = lines_df.filter("span IS NOT NULL")
    sizes_df = multiline_df.groupBy(*_SPAN_KEY).agg(
        F.sum(F.octet_length(LINE) + 1).alias("n_bytes")
    )
    multiline_df = join_lookup(
        multiline_df,
        create_snapshot(sizes_df.filter(F.col("n_bytes") > max_record_bytes)),
        _SPAN_KEY,
        weight="n_bytes",
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct(*_LINE_ORDER, LINE))).alias(
        "parts"
    )
    merged_df = (
        multiline_df.filter("n_bytes IS NULL").groupBy(*_SPAN_KEY).agg(sorted_lines)
    )
    merged_df = merged_df.selectExpr(
        "file_key",
        *(f"parts[0].{name}" for name in _LINE_ORDER),
        f"array_join(parts.{LINE}, '\n')",
    )
    # Materialize the merged records so later passes do not repeat the shuffle.
    merged_df = TableStore.scratch(spark, "records").write(
        "joined", merged_df.toDF("file_key", *_LINE_ORDER, LINE)
    )
    complete_df = lines_df.filter("span IS NULL").drop("span").union(merged_df)
    trimmed_line = F.when(
        F.col(LINE).endswith("\r"), F.left(LINE, F.length(LINE) - 1)
    ).otherwise(F.col(LINE))
    oversized_df = multiline_df.filter("n_bytes IS NOT NULL").select(
        *complete_df.columns, F.lit(False)
    )
    return complete_df.withColumns({LINE: trimmed_line, "is_whole": F.lit(True)}).union(
        oversized_df
    )


def _with_spans(lines_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Merge records within each task, and add ``line_no`` and a ``span`` ID for each remaining multiline record."""
    line = F.col(LINE)
    is_reset = (
        ~F.col("swaps")
        & line.contains('"')
        & ~has_unclosed_quote(F.concat(F.lit('"'), line))
    )
    scanned_df = (
        lines_df.withColumns(
            {
                "line_no": F.monotonically_increasing_id(),
                "swaps": has_unclosed_quote(line),
            }
        )
        .withColumn("resets", is_reset)
        .mapInArrow(partial(_scan_partition, max_record_bytes), _SCANNED_LINES_SCHEMA)
    )
    scanned_df = TableStore.scratch(lines_df.sparkSession, "records").write(
        "lines", scanned_df
    )

    preceding_window = (
        Window.partitionBy("file_key")
        .orderBy(*_SPLIT_KEY[1:])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = (
        scanned_df.groupBy(*_SPLIT_KEY)
        .agg(
            F.count("*").alias("n_lines"),
            F.max("total").alias("total"),
            F.max("final").alias("final"),
        )
        .withColumn(
            "carried_swaps", F.zeroifnull(F.sum("total").over(preceding_window))
        )
        .withColumn(
            "carried_reset",
            F.max(F.expr("carried_swaps + final")).over(preceding_window),
        )
    )
    swaps_before = "carried_swaps + n_swaps"
    in_quotes = f"({swaps_before} - coalesce(carried_swaps + last_reset, carried_reset, 0)) % 2 = 1"
    span_expr = f"CASE WHEN {in_quotes} THEN {swaps_before} WHEN swaps THEN {swaps_before} + 1 END AS span"
    return join_lookup(
        scanned_df, create_snapshot(splits_df), _SPLIT_KEY, weight="n_lines"
    ).selectExpr("file_key", *_LINE_ORDER, LINE, span_expr)


def _scan_partition(
    max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Track the quote state counters for each split in a partition, and merge records with known boundaries."""
    current_split = None
    for batch in chain.from_iterable(map(_slice_by_split, batches)):
        split_key = tuple(batch[name][0].as_py() for name in _SPLIT_KEY)
        if split_key != current_split:
            # A file starts outside quotes, which is equivalent to a reset.
            current_split = split_key
            total_swaps = 0
            final_reset = 0 if split_key[1:] == (0, 0) else _NO_RESET
        swaps, resets = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("swaps", "resets")
        )
        n_swaps = np.cumsum(np.append(total_swaps, swaps))
        last_reset = np.maximum.accumulate(
            np.append(final_reset, np.where(resets, n_swaps[:-1], _NO_RESET))
        )
        total_swaps = n_swaps[-1]
        final_reset = last_reset[-1]
        yield _merge_complete_records(batch, n_swaps, last_reset, max_record_bytes)


def _slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slice a batch at input split boundaries."""
    key_changes = [
        pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(zero_copy_only=False)
        for name in _SPLIT_KEY
    ]
    boundaries = [0, *np.flatnonzero(np.any(key_changes, axis=0)) + 1, batch.num_rows]
    return (batch[start:end] for start, end in pairwise(boundaries) if start < end)


def _merge_complete_records(
    batch: pa.RecordBatch,
    n_swaps: np.ndarray,
    last_reset: np.ndarray,
    max_record_bytes: int,
) -> pa.RecordBatch:
    """Return one row per record known to start and end within the batch, and one row per remaining line.

    ``n_swaps`` and ``last_reset`` hold the counters before each line and after the last one. Only the
    remaining lines keep their counters; every row gets the ending values as ``total`` and ``final``.
    """
    text = batch[LINE]
    outside_quotes = (last_reset != _NO_RESET) & ((n_swaps - last_reset) % 2 == 0)
    byte_offsets = np.cumsum(np.append(0, pc.binary_length(text).to_numpy() + 1))
    within_limit = np.diff(byte_offsets[outside_quotes]) <= max_record_bytes
    is_complete = np.concatenate([[False], within_limit, [False]])[
        np.cumsum(outside_quotes[:-1])
    ]
    row_starts = np.flatnonzero(outside_quotes[:-1] | ~is_complete)
    grouped_lines = pa.ListArray.from_arrays(
        pa.array(np.append(row_starts, len(text)), pa.int32()), text
    )
    is_record = is_complete[row_starts]
    final_reset = np.full(len(row_starts), last_reset[-1])
    return pa.record_batch(
        {
            **{name: batch[name].take(row_starts) for name in (*_SPLIT_KEY, "line_no")},
            LINE: pc.binary_join(grouped_lines, pa.scalar("\n", text.type)),
            "swaps": pa.array(np.diff(n_swaps)[row_starts] > 0, mask=is_record),
            "n_swaps": pa.array(n_swaps[row_starts], mask=is_record),
            "last_reset": pa.array(
                last_reset[row_starts],
                mask=is_record | (last_reset[row_starts] == _NO_RESET),
            ),
            "total": pa.array(np.full(len(row_starts), n_swaps[-1])),
            "final": pa.array(final_reset, mask=final_reset == _NO_RESET),
        }
    )
