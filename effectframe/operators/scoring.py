"""Score predictions by root mean squared error (RMSE), with optional bootstrap confidence intervals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.functions.aggregates import rmse
from effectframe.operators.columns import explode_labelled_rows
from effectframe.operators.joins import join_lookup
from effectframe.operators.ordering import add_running_totals
from effectframe.operators.snapshot import create_snapshot

_CELLS_PER_BLOCK = 16


def score_predictors(
    df: DataFrame, target: str, predictors: Mapping[str, Column]
) -> DataFrame:
    """Return each ``predictor``'s ``rmse``, which propagates nulls, and ``rmse_present``, which ignores them."""
    n_rows = F.count("*")
    scores = {}
    for name, prediction in predictors.items():
        error = F.col(target) - prediction
        scores[name] = [
            n_rows.alias("n_rows"),
            (n_rows - F.count(error)).alias("n_missing"),
            rmse(error).alias("rmse"),
            rmse(error, skip_nulls=True).alias("rmse_present"),
        ]
    return df.agg(explode_labelled_rows("predictor", scores))


def bootstrap_rmse(
    df: DataFrame,
    errors: Mapping[str, Column],
    id_column: str,
    confidence_level: float = 0.95,
    n_resamples: int = 1000,
    n_blocks: int = 2048,
    seed: int = 1,
) -> DataFrame:
    """Return each ``model``'s exact ``n_rows`` and ``rmse``, with bootstrap bounds ``rmse_low`` and ``rmse_high``.

    Rows are hashed into random blocks by their unique id, and blocks are sampled with replacement.
    A sum over random blocks has the same variance as a sum over rows, so the interval matches the
    ordinary bootstrap, but the table is scanned only once regardless of the number of resamples.
    """
    sse_cols = [f"squares_{index}" for index in range(len(errors))]
    # Hash rows into finer cells and assign those to blocks round-robin, so small inputs get one block per row.
    cell_id = F.pmod(
        F.xxhash64(F.lit(seed), id_column), _CELLS_PER_BLOCK * n_blocks
    ).alias("cell")
    sum_exprs = {name: F.sum(name).alias(name) for name in ["n", *sse_cols]}
    cell_stats = create_snapshot(
        df.groupBy(cell_id).agg(
            F.expr("1 AS cells"),
            F.expr("count(*) AS n"),
            *(
                F.sum(error * error).alias(name)
                for name, error in zip(sse_cols, errors.values(), strict=True)
            ),
        ),
        **sum_exprs,
    )
    numbered_df = add_running_totals(cell_stats, [], ["cell"], ["cells"])
    blocks_df = numbered_df.groupBy(
        F.expr(f"(cells_upto - 1) % {n_blocks} AS drawn")
    ).agg(*sum_exprs.values())

    n_nonempty_blocks = max(min(cell_stats.n_rows, n_blocks), 1)
    samples_df = df.sparkSession.range(n_resamples * n_nonempty_blocks).selectExpr(
        f"id div {n_nonempty_blocks} AS resample",
        f"pmod(xxhash64(id, {seed}), {n_nonempty_blocks}) AS drawn",
    )
    resampled_df = (
        join_lookup(samples_df, cell_stats.derive(blocks_df), ["drawn"])
        .groupBy("resample")
        .agg(*(F.expr(f"sqrt(sum({name}) / sum(n)) AS {name}") for name in sse_cols))
    )

    tail_prob = (1 - confidence_level) / 2
    n_rows = F.lit(cell_stats.totals["n"] or 0).cast("bigint")
    intervals = {
        model: [
            n_rows.alias("n_rows"),
            F.sqrt(
                F.try_divide(F.lit(cell_stats.totals[name]).cast("double"), n_rows)
            ).alias("rmse"),
            F.expr(
                f"percentile_disc({tail_prob}) WITHIN GROUP (ORDER BY {name})"
            ).alias("rmse_low"),
            F.expr(
                f"percentile_disc({1 - tail_prob}) WITHIN GROUP (ORDER BY {name})"
            ).alias("rmse_high"),
        ]
        for model, name in zip(errors, sse_cols, strict=True)
    }
    return resampled_df.agg(explode_labelled_rows("model", intervals))
