"""Fit and score a grid of effects models from sufficient statistics, rescanning rows only to avoid precision loss."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import constant, double_sql
from effectframe.models.levelgraph import LevelGraph
from effectframe.models.rescoring import compute_squared_errors
from effectframe.models.tally import MEAN_FACTOR, SPLIT_NAMES, SufficientStats
from effectframe.operators.joins import join_null_safe, join_lookup
from effectframe.operators.snapshot import Snapshot, checkpoint, create_snapshot

_VARIANT_KEYS = ("order_no", "penalty_step")

# A squared error below this fraction of the terms it is derived from has lost too many digits to cancellation.
_CANCELLATION_THRESHOLD = 1e-3


def check_penalty(penalty: float) -> float:
    """Validate that the penalty is finite and non-negative, and return it as a float."""
    if not 0 <= penalty < math.inf:
        raise ValueError(f"A penalty must be finite and not negative, got {penalty}.")
    return float(penalty)


def effect_sql(penalty: str) -> str:
    """Return SQL for a level's effect from its train residual sum and row count, or 0 if it has no train rows."""
    return f"IF(n_train > 0, sum_train / (n_train + {penalty}), 0D)"


def error_sql(split: str) -> str:
    """Return SQL for a level's remaining squared error in a split, assuming ``squares`` is computed on its residuals.

    The error is the within-level sum of squares plus the count-weighted squared difference between
    the mean and the effect. Both terms are non-negative, so there is no cancellation.
    """
    return f"(squares_{split} + zeroifnull(try_divide(pow(sum_{split} - n_{split} * effect, 2), n_{split})))"


def _gain_sql(split: str) -> str:
    """Return SQL for the reduction in a split's sum of squared errors due to a level's effect."""
    return f"effect * (2 * sum_{split} - n_{split} * effect)"


def penalty_sql(penalties: Sequence[float]) -> str:
    """Return SQL for the penalty at index ``penalty_step``."""
    return f"array({', '.join(map(double_sql, penalties))})[penalty_step]"


@dataclass(frozen=True)
class ModelGrid:
    """Fitted models, one per combination of fit, factor order and penalty.

    ``levels`` has one row per model and level: the ``turn`` at which its factor was fitted, its row
    counts and residual sums at that point, and its ``effect``. ``rescan`` comes from ``SufficientStats``.
    """

    levels: DataFrame
    factors: Sequence[str]
    fits: Sequence[Mapping[str, str]]
    by: Sequence[str]
    orders: Sequence[Sequence[str]]
    penalties: Sequence[float]
    rescan: Callable[[], DataFrame]

    def effects(self) -> DataFrame:
        """Return each model's ``effect`` and ``n_rows`` per ``factor`` and ``level``; the mean has a null factor."""
        factor_names = constant([None, *self.factors], "array<string>")
        return self.levels.filter(f"n_train > 0 OR factor = {MEAN_FACTOR}").select(
            *self._model_columns(),
            factor_names[F.col("factor")].alias("factor"),
            "level",
            F.expr("n_train AS n_rows"),
            F.expr("IF(n_train > 0, effect, NULL) AS effect"),
        )

    def errors(self, prefixes: bool = False) -> DataFrame:
        """Return each model's row counts, ``mean``, ``train_rmse``, ``test_rmse`` and mean-only ``baseline_rmse``.

        With ``prefixes``, also return a row for each smaller ``n_factors``. Stopping early does not
        change the earlier effects, so those models need no extra computation.

        The errors of the mean and the first factor are computed from within-level sums of squares.
        Later factors subtract their gains from the first factor's error, which causes cancellation
        if the remaining error is small. Models that would lose more than three digits are rescored
        on the source rows, all in one extra pass. The grid is evaluated eagerly to find them, so
        the result is cheap to read repeatedly.
        """
        estimates = self._estimates()
        models_df = (
            self._rescored(estimates)
            if estimates.totals["n_doubtful"]
            else estimates.frame
        )
        order_length = constant([len(order) for order in self.orders], "array<int>")[
            F.col("order_no")
        ]
        return models_df.withColumn(
            "n_factors",
            F.explode(F.sequence(F.lit(0), order_length)) if prefixes else order_length,
        ).select(
            *self._model_columns(),
            "n_factors",
            "n_train",
            "n_test",
            F.expr("IF(n_train > 0, effect, NULL) AS mean"),
            F.expr(f"{_rmse_sql('test', '0')} AS baseline_rmse"),
            *(
                F.expr(f"{_rmse_sql(split, 'n_factors')} AS {split}_rmse")
                for split in SPLIT_NAMES
            ),
        )

    @property
    def _keys(self) -> list[str]:
        return [*self.by, "fit", *_VARIANT_KEYS]

    def _estimates(self) -> Snapshot:
        """Estimate each model's squared errors per turn without a rescan, flagging precision loss as ``is_doubtful``."""
        turns = range(max(map(len, self.orders)) + 1)
        precision_loss = " OR ".join(
            [
                "false",
                *(
                    _precision_loss_sql(turn, split)
                    for turn in turns[2:]
                    for split in SPLIT_NAMES
                ),
            ]
        )
        models_df = self.levels.groupBy(*self._keys).agg(
            *(
                F.expr(f"sum(IF(turn = 0, {name}, 0)) AS {name}")
                for name in ("effect", "n_train", "n_test")
            ),
            *(
                F.array(
                    *(F.expr(_error_after_turn_sql(turn, split)) for turn in turns)
                ).alias(f"errors_{split}")
                for split in SPLIT_NAMES
            ),
            F.expr(f"coalesce({precision_loss}, false) AS is_doubtful"),
        )
        return create_snapshot(models_df, n_doubtful=F.count_if("is_doubtful"))

    def _rescored(self, estimates: Snapshot) -> DataFrame:
        """Return the estimates with the errors of all flagged models recomputed in one pass over the source rows."""
        imprecise_df = estimates.frame.filter("is_doubtful").drop(
            *(f"errors_{split}" for split in SPLIT_NAMES)
        )
        effects_df = join_lookup(
            self.levels,
            estimates.derive(imprecise_df.select(*self._keys)),
            self._keys,
            "inner",
        )
        orders = [
            [MEAN_FACTOR, *(self.factors.index(factor) + 1 for factor in order)]
            for order in self.orders
        ]
        rescored_df = compute_squared_errors(
            self.rescan(), effects_df, [*self.by, "fit"], orders, len(self.penalties)
        )
        precise_df = estimates.frame.filter("NOT is_doubtful")
        return checkpoint(
            precise_df.unionByName(
                join_null_safe(imprecise_df, rescored_df, self._keys)
            )
        )

    def _model_columns(self) -> list[Column | str]:
        """Return the columns that identify the model of a result row."""
        fit = constant(self.fits, "array<struct<sample string, target string>>")[
            F.col("fit")
        ]
        order_labels = constant(
            [",".join(order) for order in self.orders], "array<string>"
        )
        return [
            *self.by,
            fit["sample"].alias("sample"),
            fit["target"].alias("target"),
            order_labels[F.col("order_no")].alias("factor_order"),
            "penalty_step",
            F.expr(f"{penalty_sql(self.penalties)} AS penalty"),
        ]


def _error_after_turn_sql(turn: int, split: str) -> str:
    """Return SQL that aggregates a model's levels into its squared error after fitting the factors up to ``turn``."""
    if turn <= 1:
        return f"sum(IF(turn = {turn}, {error_sql(split)}, 0))"
    return f"{_error_after_turn_sql(1, split)} - sum(IF(turn BETWEEN 2 AND {turn}, {_gain_sql(split)}, 0))"


def _precision_loss_sql(turn: int, split: str) -> str:
    """Return an aggregate SQL predicate that detects catastrophic cancellation in ``_error_after_turn_sql``.

    It is false if any possible loss is below the floating-point precision of the target itself. Rounding
    noise from a constant target therefore does not trigger a rescan, which would be no more accurate.
    """
    gains = f"sum(IF(turn BETWEEN 2 AND {turn}, abs(2 * effect * sum_{split}) + n_{split} * effect * effect, 0))"
    magnitude = f"({_error_after_turn_sql(1, split)} + {gains})"
    noise_floor = f"{double_sql(sys.float_info.epsilon)} * sum(IF(turn = 0, n_{split} * effect * effect, 0))"
    return f"({_error_after_turn_sql(turn, split)} < {_CANCELLATION_THRESHOLD} * {magnitude} AND {magnitude} > {noise_floor})"


def _rmse_sql(split: str, n_factors: str) -> str:
    # Clamp at zero: rounding can make the sum of squared deviations of equal values slightly negative.
    return f"IF(n_train > 0, sqrt(try_divide(greatest(errors_{split}[{n_factors}], 0), n_{split})), NULL)"


def fit_grid(
    stats: SufficientStats,
    penalties: Sequence[float],
    orders: Sequence[Sequence[str]] | None = None,
    own_penalties: Mapping[str, float] | None = None,
) -> ModelGrid:
    """Fit every combination of penalty and factor order. The order defaults to ``stats.factors``.

    Penalties and orders are grouping keys, so the plan has one join and one aggregation per
    factor regardless of grid size. An order may omit factors. ``own_penalties`` overrides the
    penalty of the given factors in every model.
    """
    if not penalties:
        raise ValueError("Expected at least one penalty.")
    orders = [tuple(order) for order in orders or [stats.factors]]
    overrides = own_penalties or {}
    variants = _ModelVariants(
        [[MEAN_FACTOR, *stats.numbers(order)] for order in orders],
        list(map(check_penalty, penalties)),
        {MEAN_FACTOR: 0.0}
        | dict(
            zip(
                stats.numbers(list(overrides)),
                map(check_penalty, overrides.values()),
                strict=True,
            )
        ),
    )
    factor_turn = variants.turn_sql("factor")

    graph = LevelGraph(stats, both_ways=variants.go_backwards)
    state = graph.spread(
        variants.expand(graph.levels).filter(f"{factor_turn} >= 0"),
        _VARIANT_KEYS,
        len(variants),
    )
    # Each level starts with the target sums; subtracting the effects of preceding factors leaves residual sums.
    for turn in range(max(map(len, orders))):
        state = graph.subtract(
            state,
            amount=f"IF({factor_turn} = {turn}, {variants.effect_sql()}, NULL)",
            senders=variants.factors_at(turn),
            balances={f"sum_{split}": split for split in SPLIT_NAMES},
            variant_keys=_VARIANT_KEYS,
            receives=f"{variants.turn_sql('to_factor')} > {turn}",
        )
    levels_df = state.selectExpr(
        "*", f"{variants.effect_sql()} AS effect", f"{factor_turn} AS turn"
    )
    return ModelGrid(
        levels_df,
        stats.factors,
        stats.fits,
        stats.by,
        orders,
        variants.penalties,
        stats.rescan,
    )


@dataclass(frozen=True)
class _ModelVariants:
    """The factor order and penalty combinations of one fit. Orders list factor numbers, starting with the mean."""

    orders: Sequence[list[int]]
    penalties: Sequence[float]
    own_penalties: Mapping[int, float]

    def __len__(self) -> int:
        return len(self.orders) * len(self.penalties)

    @property
    def go_backwards(self) -> bool:
        """Whether any order rearranges the original factors rather than only omitting some."""
        return any(order != sorted(order) for order in self.orders)

    def factors_at(self, turn: int) -> set[int]:
        """Return the factors fitted at ``turn`` in any order."""
        return {order[turn] for order in self.orders if turn < len(order)}

    def expand(self, levels_df: DataFrame) -> DataFrame:
        """Explode each level into one row per ``order_no`` and ``penalty_step``."""
        per_order_df = levels_df.selectExpr(
            "*", f"explode(sequence(0, {len(self.orders) - 1})) AS order_no"
        )
        return per_order_df.selectExpr(
            "*", f"explode(sequence(0, {len(self.penalties) - 1})) AS penalty_step"
        )

    def turn_sql(self, factor: str) -> str:
        """Return SQL for a factor's zero-based position in the row's order, or -1 if it is omitted."""
        order_arrays = ", ".join(
            f"array({', '.join(map(str, order))})" for order in self.orders
        )
        return f"int(array_position(array({order_arrays})[order_no], {factor}) - 1)"

    def effect_sql(self) -> str:
        """Return SQL for a level's effect using its factor's penalty override, falling back to the row's penalty."""
        override_cases = " ".join(
            f"WHEN {factor} THEN {double_sql(penalty)}"
            for factor, penalty in self.own_penalties.items()
        )
        return effect_sql(
            f"CASE factor {override_cases} ELSE {penalty_sql(self.penalties)} END"
        )
