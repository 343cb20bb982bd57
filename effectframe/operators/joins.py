"""Null-safe, skew-resistant joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from effectframe.functions.literals import create_literal_df, quoted
from effectframe.operators.snapshot import Snapshot, create_snapshot
from effectframe.settings import get_shuffle_partitions

SALT = "_salt"

# Split skewed keys into buckets smaller than an average partition, since several may hash to the same task.
_SALT_BUCKETS_PER_TASK = 4


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from ``left``."""
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


class Salting:
    """Salts the skewed keys of a shuffle join in proportion to their row counts.

    Call ``scatter`` on the skewed side and ``replicate`` on the other, then add ``SALT`` to the
    join keys. Keys that are not skewed are neither split nor replicated.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> None:
        """Detect skewed keys in ``df``, counting each row ``weight`` times if that column is given."""
        row_count = F.sum(weight) if weight else F.count("*")
        key_counts = create_snapshot(
            df.groupBy(*keys).agg(row_count.alias("_load")), load=F.sum("_load")
        )
        n_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        bucket_size = max((key_counts.totals["load"] or 0) / n_buckets, 1.0)
        skewed_df = key_counts.frame.filter(F.col("_load") > bucket_size)
        self._keys = keys
        # Fewer than n_buckets keys can exceed bucket_size, which bounds the broadcast size.
        self._crowded = F.broadcast(
            skewed_df.select(
                *keys, F.ceil(F.col("_load") / bucket_size).alias("_n_salts")
            )
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts, using a row hash so task retries are deterministic."""
        return self._with_salt(
            df, F.pmod(F.xxhash64("*"), F.expr("coalesce(_n_salts, 1)"))
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return self._with_salt(
            df, F.expr("explode(sequence(0L, coalesce(_n_salts, 1) - 1))")
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_null_safe(df, self._crowded, self._keys)
            .withColumn(SALT, salt)
            .drop("_n_salts")
        )


def join_lookup(
    fact_df: DataFrame,
    lookup: Snapshot,
    keys: Sequence[str],
    how: str = "left",
    weight: str | None = None,
) -> DataFrame:
    """Null-safe join ``fact_df`` to ``lookup``, which must have one row per key.

    A small lookup table is broadcast to avoid shuffling the fact table. A large one uses a salted
    shuffle join. ``weight`` names a column of ``lookup`` holding the expected fact row count for
    each key, which avoids an extra pass to count them. Salts are derived from a row hash, so
    include a unique id in ``fact_df`` if its rows would otherwise be identical.
    """
    if lookup.is_small:
        return join_null_safe(fact_df, F.broadcast(lookup.frame), keys, how)
    salting = Salting(lookup.frame, keys, weight) if weight else Salting(fact_df, keys)
    joined_df = join_null_safe(
        salting.scatter(fact_df), salting.replicate(lookup.frame), [*keys, SALT], how
    )
    return joined_df.drop(SALT)


def fill_missing_groups(
    agg_df: DataFrame,
    keys: Sequence[str],
    expected_rows: Sequence[Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Left join ``expected_rows`` to ``agg_df``, so groups with no data appear with nulls.

    ``agg_df`` must be aggregated by ``keys`` and contain only the expected key values. This bounds
    its size regardless of the input data, so it is safe to broadcast.
    """
    return create_literal_df(agg_df.sparkSession, expected_rows, schema).join(
        F.broadcast(agg_df), list(keys), "left"
    )


class IdBitmap:
    """A bitmap of integer ids for filtering tables in which those ids are unique.

    Each id is one bit in a 64-bit word, so ids are deduplicated before the shuffle and a dense set
    compresses to one row per 64 ids. The bitmap's size is measured once. If it is small, it is
    broadcast and the filtered tables are not shuffled.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        if not isinstance(df.schema[key].dataType, IntegralType):
            raise TypeError(
                f"Ids must be integers, but {key} is {df.schema[key].dataType.simpleString()}."
            )
        word_index = f"shiftright(bigint({quoted(key)}), 6)"
        bit_index = f"int({quoted(key)} & 63)"
        bitmap = create_snapshot(
            df.groupBy(F.expr(f"{word_index} AS _word")).agg(
                F.expr(f"bit_or(shiftleft(1L, {bit_index})) AS _bits")
            )
        )
        self.is_small = bitmap.is_small
        self._words = bitmap.frame.hint("broadcast" if self.is_small else "merge")
        self._matches = F.expr(
            f"{word_index} = _word AND bit_get(_bits, {bit_index}) = 1"
        )

    def listed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is in the bitmap (semi join)."""
        return df.join(self._words, self._matches, "left_semi")

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the bitmap (anti join)."""
        return df.join(self._words, self._matches, "left_anti")

    def flag(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a Boolean ``output_col`` indicating whether each row's id is in the bitmap."""
        joined_df = df.join(self._words, self._matches, "left")
        return joined_df.withColumn(output_col, F.expr("_word IS NOT NULL")).drop(
            "_word", "_bits"
        )
