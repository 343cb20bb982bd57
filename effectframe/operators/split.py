"""Deterministic train/test splits.

An exact stratified split orders each stratum by a seeded hash of the row id and assigns the first
rows to the test set. Sorting each stratum would put a quarter of the table into one task.
Instead, ``plan_split`` finds the cutoff (the last test row) of each stratum. Test membership is
then a column expression that compares each row with its cutoff, with no shuffle or join.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from effectframe.functions.literals import constant
from effectframe.functions.numeric import ceil_fraction
from effectframe.operators.ordering import add_running_totals
from effectframe.operators.quantiles import (
    count_upto_quantile,
    cumulative_counts,
    quantile,
)
from effectframe.operators.snapshot import create_snapshot

QUARTILE_BREAKS = (0.0, 0.25, 0.5, 0.75, 1.0)

# Hashes are uniform, so the k-th smallest of n lies within 3 / sqrt(n) of k / n in all but about
# one in thirty million cases. If a cutoff is not found, the search is retried with a wider margin.
_INITIAL_MARGIN = 3.0
_MARGIN_GROWTH = 8.0
_HASH_SPACE = 16**32


def compute_quantile_strata(
    df: DataFrame, column: str, test_share: Fraction, by: Sequence[str] = ()
) -> DataFrame:
    """Bin a column at its distinct quartiles and return each ``stratum``'s breaks, ``n_rows`` and ``n_test``.

    Strata are right-closed, and the first also includes the minimum. Duplicate quartiles produce
    fewer than four strata, a constant column produces one, and nulls are excluded.
    """
    breaks = [
        F.struct(quantile(p).alias("at"), count_upto_quantile(p).alias("upto"))
        for p in QUARTILE_BREAKS
    ]
    return (
        cumulative_counts(df, column, by)
        .groupBy(*by)
        .agg(
            F.array_distinct(F.array(*breaks)).alias("breaks"),
            F.expr("sum(n) AS n_values"),
        )
        .filter("n_values > 0")
        .withColumn(
            "stratum", F.expr("explode(sequence(1, greatest(size(breaks) - 1, 1)))")
        )
        .selectExpr(
            "*",
            "breaks[stratum - 1] AS lower",
            "breaks[least(stratum, size(breaks) - 1)] AS upper",
        )
        .select(
            *by,
            "stratum",
            F.expr("lower.at AS lower_break"),
            F.expr("upper.at AS upper_break"),
            F.expr("upper.upto - IF(stratum = 1, 0, lower.upto) AS n_rows"),
        )
        .withColumn("n_test", ceil_fraction(F.col("n_rows"), test_share))
    )


@dataclass(frozen=True)
class StratifiedSplit:
    """Stratum boundaries and hash cutoffs that assign each row of one table to train or test."""

    target: str
    id_column: str
    inner_breaks: Sequence[float]
    # For each seed, the digest and id of every stratum's last test row; None for an empty stratum.
    cutoffs: Mapping[int, Sequence[Mapping[str, str | int] | None]]

    def stratum(self) -> Column:
        """Return the row's 1-based stratum, or null if the target is null."""
        return _assign_stratum(self.target, self.inner_breaks)

    def is_test(self, seed: int) -> Column:
        """Return whether the row is in the test set for ``seed``, or null if the target is null."""
        row_id = F.col(self.id_column).cast("bigint")
        sort_key = F.struct(
            _hash_row_id(F.lit(seed), row_id).alias("digest"), row_id.alias("id")
        )
        cutoffs = constant(
            self.cutoffs[seed], "array<struct<digest string, id bigint>>"
        )
        return sort_key <= F.try_element_at(cutoffs, self.stratum())


def plan_split(
    df: DataFrame,
    target: str,
    id_column: str,
    test_share: Fraction,
    seeds: Sequence[int],
) -> StratifiedSplit:
    """Plan splits that assign exactly ``ceil(n * test_share)`` rows of each quartile stratum to the test set.

    Rows are ordered by the MD5 of ``"<seed>:<id>"``, so the result is independent of partitioning
    and row order. ``id_column`` must contain unique integers. Planning takes two column-pruned
    scans, regardless of the number of seeds.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, got {test_share}.")
    strata = sorted(compute_quantile_strata(df, target, test_share).collect())
    inner_breaks = [stratum.upper_break for stratum in strata[:-1]]
    hashed_df = (
        df.filter(F.col(target).isNotNull())
        .select(
            _assign_stratum(target, inner_breaks).alias("stratum"),
            F.col(id_column).cast("bigint").alias("id"),
        )
        .withColumn("seed", F.explode(constant(seeds, "array<bigint>")))
        .withColumn("digest", _hash_row_id(F.col("seed"), F.col("id")))
    )

    margin = _INITIAL_MARGIN
    cutoff_rows = _find_test_cutoffs(hashed_df, strata, margin)
    while any(row.id is None for row in cutoff_rows):
        margin *= _MARGIN_GROWTH
        cutoff_rows = _find_test_cutoffs(hashed_df, strata, margin)

    cutoff_lookup = {
        (row.seed, row.stratum): {"digest": row.digest, "id": row.id}
        for row in cutoff_rows
    }
    cutoffs = {
        seed: [cutoff_lookup.get((seed, stratum.stratum)) for stratum in strata]
        for seed in seeds
    }
    return StratifiedSplit(target, id_column, inner_breaks, cutoffs)


def _find_test_cutoffs(
    hashed_df: DataFrame, strata: Sequence[Row], margin: float
) -> list[Row]:
    """Return the ``n_test``-th row in hash order for each seed and stratum.

    Digests outside a narrow band around the expected cutoff are clamped to its bounds and
    aggregated before the shuffle, so only about ``sqrt(n)`` rows are sorted. The returned id is
    null if the cutoff falls outside the band.
    """
    bands = constant(
        [_band(stratum, margin) for stratum in strata],
        "array<struct<low string, high string>>",
    )
    n_test = F.element_at(
        constant([stratum.n_test for stratum in strata], "array<bigint>"),
        F.col("stratum"),
    )
    counts = (
        hashed_df.withColumn("band", F.element_at(bands, F.col("stratum")))
        .groupBy(
            "seed",
            "stratum",
            F.expr("least(greatest(digest, band.low), band.high) AS digest"),
            F.expr("IF(digest >= band.low AND digest <= band.high, id, NULL) AS id"),
        )
        .agg(F.expr("count(*) AS n"))
    )
    ranked = add_running_totals(
        create_snapshot(counts), ["seed", "stratum"], ["digest", "id"], ["n"]
    )
    return ranked.filter(
        n_test.between(F.expr("n_upto - n + 1"), F.col("n_upto"))
    ).collect()


def _band(stratum: Row, margin: float) -> dict[str, str] | None:
    """Return the digest range expected to contain the stratum's cutoff, or None for an empty stratum."""
    if stratum.n_rows == 0:
        return None
    centre = stratum.n_test / stratum.n_rows
    half_width = margin / math.sqrt(stratum.n_rows)
    low = max(int((centre - half_width) * _HASH_SPACE), 0)
    high = min(int((centre + half_width) * _HASH_SPACE), _HASH_SPACE - 1)
    return {"low": f"{low:032x}", "high": f"{high:032x}"}


def _assign_stratum(target: str, inner_breaks: Sequence[float]) -> Column:
    value = F.col(target)
    result = F.when(value.isNull(), None)
    for stratum, upper_break in enumerate(inner_breaks, start=1):
        result = result.when(value <= upper_break, stratum)
    return result.otherwise(len(inner_breaks) + 1)


def _hash_row_id(seed: Column, row_id: Column) -> Column:
    return F.md5(F.concat_ws(":", seed.cast("string"), row_id.cast("string")))


def in_deterministic_sample(row_id: Column, fraction: Fraction, seed: int) -> Column:
    """Return whether a row is in a pseudo-random ``fraction`` of rows, based on a seeded hash of its id.

    The sample size is exact only in expectation, both overall and per group. In exchange, no
    extra scan is needed, and a row's assignment is stable when other rows are added or removed.
    """
    return (
        F.pmod(F.xxhash64(F.lit(seed), row_id), fraction.denominator)
        < fraction.numerator
    )
