"""Aggregate a fact table into sufficient statistics for effects models in a single scan.

The contribution of earlier factors to a level depends only on its co-occurrence counts with
their levels. The target sum per level and the row count per level pair therefore determine
every effect and every squared error, for any penalty and any factor order. These statistics
scale with the number of levels rather than the number of rows, and partial aggregation keeps
high-frequency levels from skewing the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectframe.functions.aggregates import pooled_comoment_sql
from effectframe.functions.literals import quoted
from effectframe.functions.text import format_level
from effectframe.operators.joins import join_lookup
from effectframe.operators.ordering import add_running_totals
from effectframe.operators.snapshot import Snapshot, checkpoint, create_snapshot
from effectframe.settings import get_shuffle_partitions

# Factors are numbered from 1. The overall mean is factor 0, with a single level shared by all rows.
MEAN_FACTOR = 0

CELL_KEYS = ("from_factor", "from_level", "factor", "level")
MOMENTS = ("n", "sum", "squares")
SPLIT_NAMES = ("train", "test")

# Each row's sample membership is stored in a 64-bit bitmask, with two bits per sample.
_MAX_SAMPLES = 31

# Approximate number of cells per task in one backtest run.
_CELLS_PER_TASK = 250_000


@dataclass(frozen=True)
class SampleSpec:
    """SQL predicates that select a model's train and test rows."""

    name: str
    train: str = "true"
    test: str = "false"


ALL_ROWS = SampleSpec("all")
HOLDOUT = SampleSpec("holdout", train="NOT is_test", test="is_test")


@dataclass(frozen=True)
class SufficientStats:
    """The target's count, sum and sum of squared deviations from the cell mean, per cell and train/test split.

    A cell groups the rows that have both ``from_level`` of ``from_factor`` and ``level`` of a later
    ``factor``. Cells whose ``from_factor`` is ``MEAN_FACTOR`` therefore represent single levels, and
    the cell with a null ``from_factor`` represents the whole sample. There is one set of cells per
    value of the ``by`` columns and per ``fit``, which is an index into ``fits``.

    ``rescan`` rereads the source rows and returns the same statistics in the format of ``tally_combinations``.
    """

    table: DataFrame
    factors: Sequence[str]
    fits: Sequence[Mapping[str, str]]
    by: Sequence[str]
    rescan: Callable[[], DataFrame]

    def numbers(self, order: Sequence[str]) -> list[int]:
        """Map factor names to the factor numbers used in the table."""
        if len(set(order)) < len(order) or not set(order) <= set(self.factors):
            raise ValueError(
                f"{list(order)} is not an order of some of {list(self.factors)}."
            )
        return [self.factors.index(factor) + 1 for factor in order]

    def stored(self) -> SufficientStats:
        """Return an eagerly checkpointed copy, so multiple grids can be fitted without rereading the source rows."""
        return replace(self, table=checkpoint(self.table))


def compute_sufficient_stats(
    rows: DataFrame,
    targets: Sequence[str],
    factors: Sequence[str],
    samples: Sequence[SampleSpec] = (ALL_ROWS,),
    by: Sequence[str] = (),
) -> SufficientStats:
    """Compute sufficient statistics for one fit per target, sample and ``by`` group. Null targets are excluded."""
    if not factors or len(set(factors)) < len(factors):
        raise ValueError(
            f"Expected one or more different factors, got {list(factors)}."
        )
    if not 1 <= len(samples) <= _MAX_SAMPLES:
        raise ValueError(f"Expected 1 to {_MAX_SAMPLES} samples, got {len(samples)}.")
    fits = [
        {"sample": sample.name, "target": target}
        for sample in samples
        for target in targets
    ]

    moments_df = _explode_moments_by_fit(
        _cells(
            _select_model_inputs(rows, targets, factors, samples, by),
            targets,
            factors,
            by,
        ),
        targets,
        samples,
    )
    if not by:
        # Add an empty whole-sample cell for every fit, so fits with no rows are still reported.
        placeholders_df = rows.sparkSession.range(
            len(fits), numPartitions=1
        ).selectExpr("int(id) AS fit", f"{MEAN_FACTOR} AS factor")
        moments_df = moments_df.unionByName(placeholders_df, allowMissingColumns=True)
    rescan = partial(tally_combinations, rows, targets, factors, samples, by)
    return SufficientStats(
        _pool_moments(moments_df, [*by, "fit", *CELL_KEYS]),
        tuple(factors),
        fits,
        tuple(by),
        rescan,
    )


def tally_combinations(
    rows: DataFrame,
    targets: Sequence[str],
    factors: Sequence[str],
    samples: Sequence[SampleSpec],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the target moments per combination of ``levels`` across all factors, rather than per level pair.

    The result can be nearly as large as ``rows``, so it is only used when pairwise statistics are not enough.
    """
    inputs_df = _select_model_inputs(rows, targets, factors, samples, by)
    levels = F.array(*_format_levels(inputs_df, factors).values()).alias("levels")
    grouped_df = inputs_df.groupBy(*by, "membership", levels).agg(
        _aggregate_moments(targets)
    )
    return _pool_moments(
        _explode_moments_by_fit(grouped_df, targets, samples), [*by, "fit", "levels"]
    )


def _select_model_inputs(
    rows: DataFrame,
    targets: Sequence[str],
    factors: Sequence[str],
    samples: Sequence[SampleSpec],
    by: Sequence[str],
) -> DataFrame:
    """Select the ``by`` columns, the sample ``membership`` bitmask, and the factors and targets aliased by position."""
    conditions = [
        condition for sample in samples for condition in (sample.train, sample.test)
    ]
    membership = " + ".join(
        f"IF({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(conditions)
    )
    return rows.selectExpr(
        *map(quoted, by),
        f"{membership} AS membership",
        *(
            f"{quoted(factor)} AS factor_{number}"
            for number, factor in enumerate(factors, start=1)
        ),
        *(
            f"double({quoted(target)}) AS target_{index}"
            for index, target in enumerate(targets)
        ),
    )


def _format_levels(inputs_df: DataFrame, factors: Sequence[str]) -> dict[str, Column]:
    names = (f"factor_{number}" for number in range(1, len(factors) + 1))
    return {
        name: format_level(F.col(name), inputs_df.schema[name].dataType)
        for name in names
    }


def _aggregate_moments(targets: Sequence[str]) -> Column:
    moments = ", ".join(
        f"struct(count({y}) AS n, sum({y}) AS sum, var_pop({y}) * count({y}) AS squares)"
        for y in (f"target_{index}" for index in range(len(targets)))
    )
    return F.expr(f"array({moments}) AS moments")


def _cells(
    inputs_df: DataFrame,
    targets: Sequence[str],
    factors: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Aggregate each target's ``moments`` by sample ``membership`` and cell. A cell may span several output rows."""
    level_columns = _format_levels(inputs_df, factors)
    groupings = list(combinations(range(1, len(factors) + 1), min(2, len(factors))))
    common_keys = [*by, "membership"]
    grouped_df = inputs_df.groupingSets(
        [
            [*common_keys, *(f"factor_{number}" for number in grouping)]
            for grouping in groupings
        ],
        *common_keys,
        *level_columns,
    ).agg(F.expr("grouping_id() AS grouping"), _aggregate_moments(targets))

    cases = " ".join(
        f"WHEN {_grouping_id(pair, len(factors))} THEN {_grouping_cells_sql(pair)}"
        for pair in groupings
    )
    return grouped_df.withColumns(level_columns).select(
        *common_keys, "moments", F.expr(f"inline(CASE grouping {cases} END)")
    )


def _explode_moments_by_fit(
    grouped_df: DataFrame, targets: Sequence[str], samples: Sequence[SampleSpec]
) -> DataFrame:
    """Emit each group's moments as ``own`` for every ``fit`` it is in. Exploding after aggregation avoids extra scans."""
    return (
        grouped_df.selectExpr(
            "*", f"explode(sequence(0, {len(samples) * len(targets) - 1})) AS fit"
        )
        .selectExpr(
            "*",
            f"moments[fit % {len(targets)}] AS own",
            f"fit div {len(targets)} * 2 AS bit_no",
        )
        .selectExpr(
            "*",
            *(
                f"bit_get(membership, bit_no + {bit}) = 1 AS in_{split}"
                for bit, split in enumerate(SPLIT_NAMES)
            ),
        )
        .filter("own.n > 0 AND (in_train OR in_test)")
    )


def _pool_moments(moments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    aggregations = []
    for split in SPLIT_NAMES:
        mean = f"IF(in_{split}, own.sum / own.n, NULL)"
        aggregations += [
            F.expr(f"sum(IF(in_{split}, own.{moment}, 0)) AS {moment}_{split}")
            for moment in ("n", "sum")
        ]
        aggregations.append(
            F.expr(
                f"{pooled_comoment_sql('own.n', mean, mean, 'own.squares')} AS squares_{split}"
            )
        )
    return moments_df.groupBy(*keys).agg(*aggregations)


def _grouping_id(grouping: Sequence[int], n_factors: int) -> int:
    """Compute Spark's ``grouping_id``: one bit set per omitted factor, with the last factor least significant."""
    return sum(
        1 << (n_factors - number)
        for number in range(1, n_factors + 1)
        if number not in grouping
    )


def _grouping_cells_sql(grouping: Sequence[int]) -> str:
    """Return SQL for the cells that a group contributes to.

    A factor's single-level cells are rolled up from its pairs with factor 1. The pairs of factors 1 and 2
    also yield factor 1's levels and the whole sample. This is cheaper than adding grouping sets for them.
    """
    first, last = grouping[0], grouping[-1]
    cells = [(first, last)] if first != last else []
    if first == 1:
        cells.append((MEAN_FACTOR, last))
    if last <= 2:
        cells += [
            cell
            for cell in [(MEAN_FACTOR, first), (None, MEAN_FACTOR)]
            if cell not in cells
        ]

    def key_fields_sql(number: int | None, prefix: str) -> str:
        level = f"factor_{number}" if number else "string(NULL)"
        return f"int({'NULL' if number is None else number}) AS {prefix}factor, {level} AS {prefix}level"

    return "array({})".format(
        ", ".join(
            f"struct({key_fields_sql(src, 'from_')}, {key_fields_sql(dst, '')})"
            for src, dst in cells
        )
    )


def build_expanding_window_stats(
    period_stats: SufficientStats, cells_per_run: int | None = None
) -> Iterator[SufficientStats]:
    """Yield expanding-window backtest statistics in batches of periods, given statistics grouped by one period column.

    Each period's train rows become its test rows, and it trains on those of all earlier periods.
    These are cumulative sums of the statistics, so the fact table is not rescanned per period. However,
    every period needs all cells seen so far, so each batch (run) is limited to about ``cells_per_run``
    cells. The default scales with the session's number of shuffle partitions.
    """
    (period,) = period_stats.by
    cells = create_snapshot(
        period_stats.table,
        n_distinct=F.approx_count_distinct(F.struct("fit", *CELL_KEYS).cast("string")),
    )
    periods = create_snapshot(
        cells.frame.groupBy(period).agg(
            F.expr("1 AS periods"), F.expr("count(*) AS n_cells")
        )
    )
    steps = periods.derive(
        add_running_totals(periods, [], [period], ["periods"]).select(
            period, "n_cells", F.expr("periods_upto AS step")
        )
    )
    cells_per_run = cells_per_run or _CELLS_PER_TASK * get_shuffle_partitions(
        period_stats.table.sparkSession
    )
    batch_size = max(cells_per_run // max(cells.totals["n_distinct"], 1), 1)
    cumulative_df = _add_cumulative_sums(cells.frame, CELL_KEYS, period, steps)
    if periods.n_rows > batch_size:
        cumulative_df = checkpoint(cumulative_df)

    def rescan(batch: range) -> DataFrame:
        return _forward_fill_periods(
            _add_cumulative_sums(period_stats.rescan(), ["levels"], period, steps),
            ["levels"],
            steps,
            batch,
        )

    for first_step in range(1, max(periods.n_rows, 1) + 1, batch_size):
        batch = range(first_step, first_step + batch_size)
        yield replace(
            period_stats,
            table=_forward_fill_periods(cumulative_df, CELL_KEYS, steps, batch),
            rescan=partial(rescan, batch),
        )


def _add_cumulative_sums(
    cells_df: DataFrame, keys: Sequence[str], period: str, steps: Snapshot
) -> DataFrame:
    """Add each cell's cumulative sums over earlier periods, its ``own_step`` and the ``next_step`` in which it has rows."""
    window = Window.partitionBy("fit", *keys).orderBy("step")

    def sum_preceding(column: str) -> Column:
        return F.zeroifnull(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    # Each period adds its sum of squares plus a correction for the difference between its mean and the prior mean.
    mean_delta = "zeroifnull(try_divide(sum_train, n_train) - try_divide(earlier_sum, earlier_n))"
    added_squares = f"squares_train + pow({mean_delta}, 2) * n_train * earlier_n / greatest(n_train + earlier_n, 1)"
    return (
        join_lookup(cells_df, steps, [period], weight="n_cells")
        .withColumns(
            {
                "earlier_n": sum_preceding("n_train"),
                "earlier_sum": sum_preceding("sum_train"),
            }
        )
        .withColumn("added_squares", F.expr(added_squares))
        .withColumn("earlier_squares", sum_preceding("added_squares"))
        .withColumn("next_step", F.lead("step", default=steps.n_rows + 1).over(window))
        .withColumnRenamed("step", "own_step")
    )


def _forward_fill_periods(
    cumulative_df: DataFrame, keys: Sequence[str], steps: Snapshot, batch: range
) -> DataFrame:
    """Return the cells for each period in a batch, forward-filling a cell's sums until it next has rows."""
    increment_columns = {"n": "n_train", "sum": "sum_train", "squares": "added_squares"}
    first_step = f"greatest(own_step, {batch[0]})"
    last_step = f"least(next_step - 1, {batch[-1]})"
    exploded_df = cumulative_df.filter(f"{first_step} <= {last_step}").selectExpr(
        "*", f"explode(sequence({first_step}, {last_step})) AS step"
    )
    filled_df = exploded_df.selectExpr(
        "step",
        "fit",
        *keys,
        *(
            f"earlier_{name} + IF(step > own_step, {increment_columns[name]}, 0) AS {name}_train"
            for name in MOMENTS
        ),
        *(f"IF(step = own_step, {name}_train, 0) AS {name}_test" for name in MOMENTS),
    )
    return join_lookup(filled_df, steps, ["step"]).drop("step", "n_cells")
