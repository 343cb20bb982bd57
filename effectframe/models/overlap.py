"""Measure pairwise association between factors. Variance shared by two factors is attributed to the one fitted first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import constant
from effectframe.models.tally import MEAN_FACTOR, SufficientStats
from effectframe.operators.joins import join_lookup
from effectframe.operators.snapshot import create_snapshot


def factor_overlap(stats: SufficientStats) -> DataFrame:
    """Compute Cramer's V between each ``factor_a`` and each later ``factor_b`` over the training rows.

    It ranges from 0 (independent) to 1 (one factor determines the other), and is null if
    either factor has only one level. ``n_combinations`` is the number of distinct level pairs observed.
    """
    if stats.by or len(stats.fits) != 1:
        raise ValueError("Overlap is measured on a tally of exactly one fit.")
    cells = create_snapshot(stats.table.filter("n_train > 0"))
    marginal_counts = cells.frame.filter(f"from_factor = {MEAN_FACTOR}").select(
        "factor", "level", "n_train"
    )
    joint_counts = cells.frame.filter(f"from_factor > {MEAN_FACTOR}")
    for join_keys, count_column in [
        (["from_factor", "from_level"], "n_a"),
        (["factor", "level"], "n_b"),
    ]:
        joint_counts = join_lookup(
            joint_counts,
            cells.derive(marginal_counts.toDF(*join_keys, count_column)),
            join_keys,
        )

    # Each level's conditional frequencies sum to 1, so their total is the number of levels.
    pair_stats = joint_counts.groupBy("from_factor", "factor").agg(
        F.expr("count(*) AS n_combinations"),
        F.expr("rint(least(sum(n_train / n_a), sum(n_train / n_b))) AS fewer_levels"),
        F.expr(
            "greatest(sum((n_train / n_a) * (n_train / n_b)) - 1, 0) AS chi_squared_per_row"
        ),
    )
    factor_names = constant([None, *stats.factors], "array<string>")
    return pair_stats.select(
        factor_names[F.col("from_factor")].alias("factor_a"),
        factor_names[F.col("factor")].alias("factor_b"),
        "n_combinations",
        F.expr("sqrt(try_divide(chi_squared_per_row, fewer_levels - 1)) AS cramers_v"),
    )
