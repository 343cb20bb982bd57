"""Materialise an intermediate DataFrame and measure its size in the same pass."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from effectframe.functions.literals import quoted
from effectframe.settings import get_shared_dir, get_small_table_bytes

_WORD_BYTES = 8


@dataclass(frozen=True)
class Snapshot:
    """A checkpointed DataFrame and the metrics observed while it was written."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    totals: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast or process in a single task."""
        return self.n_bytes <= get_small_table_bytes(self.frame.sparkSession)

    def derive(self, df: DataFrame) -> Snapshot:
        """Return a snapshot of ``df``, which must derive from this one and add no rows and only numeric columns.

        If the resulting upper bound on its size is small, nothing is written. Otherwise ``df`` is
        checkpointed and measured, since a subset of a large table may still be small.
        """
        n_added_cols = max(len(df.columns) - len(self.frame.columns), 0)
        estimate = replace(
            self,
            frame=df,
            n_bytes=self.n_bytes + self.n_rows * n_added_cols * _WORD_BYTES,
        )
        if estimate.is_small:
            return estimate
        return replace(create_snapshot(df), totals=self.totals)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_snapshot(df: DataFrame, **totals: Column) -> Snapshot:
    """Checkpoint a DataFrame, computing its size and the ``totals`` aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation,
            F.expr("count(*) AS _n_rows"),
            F.expr(f"coalesce(sum({_row_size_sql(df.schema)}), 0) AS _n_bytes"),
            *(aggregate.alias(name) for name, aggregate in totals.items()),
        )
    )
    metrics = dict(observation.get)
    return Snapshot(
        checkpointed_df, metrics.pop("_n_rows"), metrics.pop("_n_bytes"), metrics
    )


def with_share(
    df: DataFrame, column: str, output_col: str, copies: int = 1
) -> DataFrame:
    """Add each row's share of the column total as ``output_col``, where the rows count that total ``copies`` times."""
    snapshot = create_snapshot(df, whole=F.sum(column) / copies)
    return snapshot.frame.withColumn(
        output_col, F.try_divide(column, F.lit(snapshot.totals["whole"]).cast("double"))
    )


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Return SQL estimating a row's in-memory size in bytes: one word per field plus variable-length data."""
    variable_sizes = (
        _variable_size_sql(prefix + quoted(field.name), field.dataType)
        for field in schema
    )
    return " + ".join(
        [
            f"{_WORD_BYTES * (len(schema) + 1)}L",
            *(f"coalesce({size}, 0)" for size in variable_sizes if size),
        ]
    )


def _variable_size_sql(value: str, data_type: DataType) -> str | None:
    """Return SQL for the size in bytes of a variable-length value, or ``None`` for a fixed-width type."""
    match data_type:
        case StringType() | BinaryType():
            return f"octet_length({value})"
        case StructType():
            return _row_size_sql(data_type, f"{value}.")
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _variable_size_sql(f"map_entries({value})", ArrayType(entry_type))
        case ArrayType() if element_size := _variable_size_sql(
            "item", data_type.elementType
        ):
            return f"aggregate({value}, 0L, (total, item) -> total + {_WORD_BYTES} + coalesce({element_size}, 0))"
        case ArrayType():
            return f"array_size({value}) * {_WORD_BYTES}L"
    return None
