"""Running totals and row numbers that avoid sorting an unbounded table in a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectframe.operators.joins import join_null_safe, join_lookup
from effectframe.operators.snapshot import Snapshot, checkpoint, create_snapshot
from effectframe.settings import get_shuffle_partitions

SortOrder = Sequence[Column | str]

_RANGE_ID = "_range"


def add_running_totals(
    snapshot: Snapshot, by: Sequence[str], order_by: SortOrder, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``<column>_upto`` and ``<column>_total`` for each of ``sum_cols``, which must be non-null.

    These are the running sum within the group, including the current row, and the group total.
    ``order_by`` must be unique within a group. A large table is range-partitioned and each
    partition is summed independently, so one group may span any number of tasks.
    """
    if snapshot.is_small:
        partitioned_df = snapshot.frame.coalesce(1).withColumn(
            _RANGE_ID, F.spark_partition_id()
        )
        return _add_window_totals(
            partitioned_df, [_RANGE_ID, *by], order_by, sum_cols
        ).drop(_RANGE_ID)

    n_partitions = get_shuffle_partitions(snapshot.frame.sparkSession)
    partitioned_df = snapshot.frame.repartitionByRange(n_partitions, *by, *order_by)
    # Range boundaries are sampled, so checkpoint to ensure both reads below see the same partitions.
    partitioned_df = checkpoint(
        partitioned_df.withColumn(_RANGE_ID, F.spark_partition_id())
    )
    totals_df = join_null_safe(
        _add_window_totals(partitioned_df, [_RANGE_ID, *by], order_by, sum_cols),
        F.broadcast(_compute_range_offsets(partitioned_df, by, sum_cols)),
        [_RANGE_ID, *by],
    )
    output_cols = [
        f"{column}_{suffix}" for column in sum_cols for suffix in ("upto", "total")
    ]
    totals_df = totals_df.withColumns(
        {name: F.col(name) + F.zeroifnull(f"_carried_{name}") for name in output_cols}
    )
    return totals_df.select(*snapshot.frame.columns, *output_cols)


def _add_window_totals(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, sum_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    frames = {
        "upto": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{column}_{suffix}": F.sum(column).over(frame)
            for column in sum_cols
            for suffix, frame in frames.items()
        }
    )


def _compute_range_offsets(
    partitioned_df: DataFrame, by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute the offsets contributed by other partitions for groups that span multiple partitions.

    Only a partition's first and last groups can cross a boundary, so there are at most two rows per partition.
    """
    subtotals_df = partitioned_df.groupBy(_RANGE_ID, *by).agg(
        *(F.sum(column).alias(column) for column in sum_cols)
    )
    totals_df = _add_window_totals(
        subtotals_df.withColumn("_parts", F.lit(1)),
        by,
        [_RANGE_ID],
        [*sum_cols, "_parts"],
    )
    offset_cols = [
        (F.col(f"{column}_{suffix}") - F.col(column)).alias(
            f"_carried_{column}_{suffix}"
        )
        for column in sum_cols
        for suffix in ("upto", "total")
    ]
    return totals_df.filter("_parts_total > 1").select(_RANGE_ID, *by, *offset_cols)


def add_row_numbers(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, as ``output_col``. ``order_by`` must be unique."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = sorted_df.select(
        F.monotonically_increasing_id().alias(output_col),
        "*",
        F.spark_partition_id().alias("_run"),
    )
    return add_row_numbers_from_runs(checkpoint(indexed_df), ["_run"], output_col).drop(
        "_run"
    )


def add_row_numbers_from_runs(
    df: DataFrame, run_keys: Sequence[str], position_col: str
) -> DataFrame:
    """Offset ``position_col`` into global row numbers starting at 1, without shuffling the rows.

    Rows with the same ``run_keys`` must have consecutive positions, such as those that
    ``monotonically_increasing_id`` assigns within a file split. Runs are numbered in ``run_keys``
    order. The positions are read twice, so ``df`` must be materialised.
    """
    run_stats = create_snapshot(
        df.groupBy(*run_keys).agg(
            F.count("*").alias("_size"),
            F.min(position_col).alias("_start"),
            F.max(position_col).alias("_end"),
        ),
        n_broken=F.expr("count_if(_end - _start + 1 != _size)"),
    )
    if run_stats.totals["n_broken"]:
        raise ValueError(
            f"The positions in {run_stats.totals['n_broken']} runs by {list(run_keys)} are not consecutive."
        )
    offsets_df = add_running_totals(run_stats, [], run_keys, ["_size"]).select(
        *run_keys, "_size", F.expr("_size_upto - _size - _start + 1 AS _shift")
    )
    joined_df = join_lookup(df, run_stats.derive(offsets_df), run_keys, weight="_size")
    return joined_df.withColumn(
        position_col, F.col(position_col) + F.col("_shift")
    ).drop("_size", "_shift")


def slice_rows(df: DataFrame, order_by: SortOrder, first: int, last: int) -> DataFrame:
    """Return sorted rows ``first`` to ``last`` (1-based, inclusive). Each task keeps at most ``last`` rows."""
    if not 1 <= first <= last:
        raise ValueError(f"Expected 1 <= first <= last, got {first} and {last}.")
    return df.orderBy(*order_by).offset(first - 1).limit(last - first + 1)
