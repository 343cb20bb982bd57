"""Deduplicate records to the latest version per key and upsert them into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import quoted
from effectframe.operators.joins import IdBitmap
from effectframe.operators.snapshot import checkpoint


def latest_per_key(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Return the entire row with the greatest ``version_cols`` for each key, preserving its nulls.

    This is an aggregation, so hot keys are reduced map-side before the shuffle. Rows with the
    same key and version are assumed to be exact duplicates.
    """
    value_struct = F.struct(*(quoted(name) for name in df.columns if name != key))
    latest_df = df.groupBy(key).agg(
        F.max_by(value_struct, F.struct(*version_cols)).alias("_latest")
    )
    return latest_df.select(key, "_latest.*").select(*map(quoted, df.columns))


def upsert(
    target_df: DataFrame, source_df: DataFrame, key: str, status_col: str = "status"
) -> DataFrame:
    """Update or insert rows by a ``key`` that is unique on both sides, keeping the columns of both.

    ``status_col`` records whether a row was ``kept``, ``updated`` or ``inserted``. Source-only
    columns are placed after it and are null in kept rows. Target-only columns keep their values
    and are null in inserted rows. As long as the source keys are small enough to broadcast, only
    the matched target rows are shuffled.
    """
    target_df, source_df = target_df.drop(status_col), checkpoint(
        source_df.drop(status_col)
    )
    source_keys = IdBitmap(source_df, key)
    unchanged_df = source_keys.unlisted(target_df).withColumn(status_col, F.lit("kept"))
    target_only_cols = [
        quoted(name) for name in target_df.columns if name not in source_df.columns
    ]
    matched_df = source_keys.listed(target_df).select(
        key, *target_only_cols, F.lit("updated").alias(status_col)
    )
    upserted_df = source_df.join(matched_df, key, "left").withColumn(
        status_col, F.coalesce(status_col, F.lit("inserted"))
    )

    source_only_cols = [
        name for name in source_df.columns if name not in target_df.columns
    ]
    value_cols = [name for name in target_df.columns if name != key]
    return unchanged_df.unionByName(upserted_df, allowMissingColumns=True).select(
        *map(quoted, [key, status_col, *source_only_cols, *value_cols])
    )
