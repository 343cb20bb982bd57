"""Helpers for embedding literals and identifiers in Spark expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def constant(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a single typed literal that is constant-folded before execution."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of literal rows that can be evaluated without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(constant(rows, f"array<struct<{schema}>>"))
    )


def double_sql(value: float | None) -> str:
    """Return SQL for an exact double literal or a typed null. A bare ``0.25`` would be parsed as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"
