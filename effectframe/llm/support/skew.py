"""Joins and prefix sums for skewed data, where a single key may account for most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectframe.settings import get_shuffle_partitions

_ROWS_PER_SALT = 128
_SALT_BUCKETS_PER_TASK = 8


def get_num_salt_buckets(df: DataFrame) -> int:
    """Return the number of salt buckets for a hot key, using several per task to balance the load."""
    return _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, which must have one row per ``key``. Neither side needs to be small.

    Hot keys are salted with a hash of the row to spread them across tasks. ``size`` optionally names
    a column of ``lookup`` with each key's row count in ``df``, which avoids an extra pass to count them.
    """
    n_buckets = get_num_salt_buckets(df)
    key_counts = (lookup.select(key, size) if size else df.groupBy(key).count()).toDF(
        key, "_load"
    )
    # The limit bounds the broadcast size. Any key it excludes has less than one bucket's share of the rows.
    hot_keys = (
        key_counts.filter(F.col("_load") > _ROWS_PER_SALT)
        .orderBy(F.desc("_load"), key)
        .limit(n_buckets)
    )
    n_salts = F.least(
        F.ceil(F.coalesce("_load", F.lit(1)) / _ROWS_PER_SALT), F.lit(n_buckets)
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.join(F.broadcast(hot_keys), key, "left")
            .withColumn("_salt", salt)
            .drop("_load")
        )

    salted_df = add_salt(df, F.pmod(F.xxhash64(*df.columns), n_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def with_prefix_sum(
    df: DataFrame,
    name: str,
    amount: Column,
    group_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add column ``name`` with the exclusive prefix sum of ``amount`` within each group.

    Rows are ordered by ``bucket``, then by ``order_by``. Each bucket is summed independently and
    only the subtotals are combined, so a single group can span any number of tasks.
    """
    # Struct equality is null-safe, so the join and the window can use the same key and share one shuffle.
    bucketed = df.withColumns(
        {"_stretch": F.struct(*group_by, bucket.alias("_part")), "_amount": amount}
    )
    subtotals = bucketed.groupBy("_stretch").agg(F.sum("_amount").alias("_amount"))
    bucket_offset = _exclusive_prefix_sum(
        [f"_stretch.{column}" for column in group_by], ["_stretch._part"]
    )
    result = bucketed.join(
        subtotals.select("_stretch", bucket_offset.alias("_carried")),
        "_stretch",
        "left",
    )
    result = result.withColumn(
        name, F.col("_carried") + _exclusive_prefix_sum(["_stretch"], order_by)
    )
    return result.drop("_stretch", "_amount", "_carried")


def hash_range_bucket(df: DataFrame, hash_column: str) -> Column:
    """Assign rows ordered by a 64-bit hash to evenly sized range buckets for ``with_prefix_sum``."""
    return F.shiftright(hash_column, 64 - get_num_salt_buckets(df).bit_length())


def _exclusive_prefix_sum(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_amount").over(window) - F.col("_amount")
