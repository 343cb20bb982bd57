"""Compute the squared errors of any number of fitted models in one pass over the data.

Rows with identical factor levels get the same prediction, so they are pre-aggregated to a count, sum and
centred sum of squares. A group's squared error is that sum of squares plus its count times its squared mean
residual. Both terms are non-negative, which avoids catastrophic cancellation however well the model fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import constant
from effectframe.models.tally import MEAN_FACTOR, SPLIT_NAMES
from effectframe.operators.joins import join_lookup
from effectframe.operators.snapshot import create_snapshot


def compute_squared_errors(
    combinations: DataFrame,
    effects: DataFrame,
    fit_keys: Sequence[str],
    orders: Sequence[Sequence[int]],
    n_penalties: int,
) -> DataFrame:
    """Return ``errors_train`` and ``errors_test`` per model: the sum of squared errors after each factor is added.

    Args:
        combinations: The pre-aggregated rows from ``tally.tally_combinations``.
        effects: The ``fit_keys``, ``order_no`` and ``penalty_step`` of each model, with the ``effect``
            of each ``factor`` and ``level``.
        fit_keys: The join keys that match each model to its rows.
        orders: The factor ids for each ``order_no``, starting with the mean factor.
        n_penalties: The number of distinct ``penalty_step`` values.
    """
    factor_ids = sorted({factor_id for order in orders for factor_id in order})
    indexed_effects = effects.withColumn(
        "model", F.expr(f"order_no * {n_penalties} + penalty_step")
    )
    cells = _with_effects(
        combinations, indexed_effects, fit_keys, factor_ids, len(orders) * n_penalties
    )

    order_no = F.expr(f"int(model div {n_penalties})")
    penalty_step = F.expr(f"model % {n_penalties}")
    factor_indices = constant(
        [[factor_ids.index(factor_id) for factor_id in order] for order in orders],
        "array<array<int>>",
    )[order_no]
    model_effects = F.array(
        *(F.get(f"effects_{factor_id}", "model") for factor_id in factor_ids)
    )
    scored_df = cells.withColumn("model", F.explode("models")).withColumns(
        {"slots": factor_indices, "own": model_effects}
    )
    steps = range(max(map(len, orders)))
    return scored_df.groupBy(
        *fit_keys, order_no.alias("order_no"), penalty_step.alias("penalty_step")
    ).agg(
        *(
            F.array(*(F.expr(_error_sql(step, split)) for step in steps)).alias(
                f"errors_{split}"
            )
            for split in SPLIT_NAMES
        )
    )


def _with_effects(
    cells: DataFrame,
    effects: DataFrame,
    fit_keys: Sequence[str],
    factor_ids: Sequence[int],
    n_models: int,
) -> DataFrame:
    """Add ``models`` and ``effects_<factor>`` arrays indexed by model id, dropping cells whose fit has no models.

    The joins therefore process each cell once; it is exploded per model only in the final aggregation.
    """
    placeholder_map_sql = (
        f"map_from_arrays(sequence(0, {n_models - 1}), array_repeat(0, {n_models}))"
    )
    effects_by_model = F.expr(
        "map_from_entries(collect_list(struct(model, effect))) AS by_model"
    )
    effects_array = F.expr(
        f"map_values(map_zip_with({placeholder_map_sql}, by_model, (number, unused, effect) -> effect))"
    )
    levels = effects.groupBy(*fit_keys, "factor", "level").agg(effects_by_model)
    levels = create_snapshot(
        levels.withColumns(
            {"models": F.map_keys("by_model"), "effects": effects_array}
        ).drop("by_model")
    )

    for factor_id in factor_ids:
        factor_effects = levels.frame.filter(
            F.col("factor") == factor_id
        ).withColumnRenamed("effects", f"effects_{factor_id}")
        if factor_id == MEAN_FACTOR:
            cells = join_lookup(
                cells,
                levels.derive(factor_effects.drop("factor", "level")),
                fit_keys,
                "inner",
            )
        else:
            keyed_cells = cells.withColumn("level", F.col("levels")[factor_id - 1])
            cells = join_lookup(
                keyed_cells,
                levels.derive(factor_effects.drop("factor", "models")),
                [*fit_keys, "level"],
            )
    return cells


def _error_sql(step: int, split: str) -> str:
    """Build SQL for the sum of squared errors using the factors up to and including ``step``. Unseen levels have zero effect."""
    effect_terms = " - ".join(
        f"zeroifnull(get(own, get(slots, {position})))" for position in range(step + 1)
    )
    return f"sum(IF(n_{split} > 0, squares_{split} + n_{split} * pow(sum_{split} / n_{split} - {effect_terms}, 2), 0))"
