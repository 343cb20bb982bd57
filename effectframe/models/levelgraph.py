"""The co-occurrence graph of factor levels, and the message-passing step shared by all solvers."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import quoted
from effectframe.models.tally import MEAN_FACTOR, SufficientStats
from effectframe.operators.joins import SALT, Salting, join_null_safe
from effectframe.operators.snapshot import create_snapshot
from effectframe.settings import get_shuffle_partitions

# Approximate number of edges needed to justify the overhead of a task.
_EDGES_PER_TASK = 100_000


class LevelGraph:
    """Sufficient statistics as a graph: vertices are levels, and edges are weighted by co-occurrence count.

    Solvers keep a state with one row per model and level. Assigning an effect to a level changes
    each neighbour's residual sum by the effect times the edge weight. This is computed by joining
    the state to the edges and aggregating: see ``subtract``.
    """

    def __init__(self, stats: SufficientStats, both_ways: bool) -> None:
        """Materialise the statistics. Edges point only to later factors unless ``both_ways`` is set."""
        self._cells = create_snapshot(stats.table)
        self.fit_keys = [*stats.by, "fit"]
        self._sender_keys = [*self.fit_keys, "factor", "level", "sends"]

        cells = self._cells.frame
        self.levels = cells.filter(
            f"from_factor IS NULL OR from_factor = {MEAN_FACTOR}"
        ).drop("from_factor", "from_level")
        forward_columns = "from_factor, from_level, factor, level"
        reverse_columns = "factor, level, from_factor, from_level"
        directions = (
            [forward_columns, reverse_columns] if both_ways else [forward_columns]
        )
        self._links = cells.selectExpr(
            *map(quoted, self.fit_keys),
            f"stack({len(directions)}, {', '.join(directions)}) AS (factor, level, to_factor, to_level)",
            "n_train AS shared_train",
            "n_test AS shared_test",
            "true AS sends",
        ).filter(f"factor IS NOT NULL AND to_factor > {MEAN_FACTOR}")
        self._salting = (
            None if self._cells.is_small else Salting(self._links, self._sender_keys)
        )

    def spread(
        self, state: DataFrame, variant_keys: Sequence[str] = (), n_variants: int = 1
    ) -> DataFrame:
        """Partition the state by model if the graph is small, so that later steps need no shuffle."""
        if self._salting:
            return state
        n_edges = self._cells.n_rows * n_variants
        n_partitions = min(
            math.ceil(n_edges / _EDGES_PER_TASK),
            get_shuffle_partitions(state.sparkSession),
        )
        return (
            state.repartition(n_partitions, *self.fit_keys, *variant_keys)
            if n_partitions > 1
            else state.coalesce(1)
        )

    def subtract(
        self,
        state: DataFrame,
        amount: str,
        senders: Collection[int],
        balances: Mapping[str, str],
        variant_keys: Sequence[str] = (),
        receives: str = "true",
    ) -> DataFrame:
        """Subtract each level's ``amount``, times the edge weight, from its neighbours' ``balances`` columns.

        Args:
            state: The fit keys, ``variant_keys``, ``factor``, ``level`` and numeric columns.
            amount: SQL expression over the state; null for a level that sends no message.
            senders: The factors whose levels may have a non-null amount.
            balances: Maps each state column to update to the split, ``train`` or ``test``, that supplies edge weights.
            variant_keys: The columns that distinguish models within one fit.
            receives: SQL predicate over the sender's state and ``to_factor`` that filters the edges.
        """
        model_keys = [*self.fit_keys, *variant_keys]
        value_columns = [
            name
            for name in state.columns
            if name not in (*model_keys, "factor", "level")
        ]
        # Every level passes through once unchanged; senders emit a second row that is joined to their edges.
        exploded_state = state.selectExpr(
            "*",
            f"{amount} AS amount",
            f"explode(IF({amount} IS NULL, array(false), array(false, true))) AS sends",
        )
        delta_exprs = {
            name: f"-amount * shared_{split}" for name, split in balances.items()
        }
        return (
            self._join_links(exploded_state, senders)
            .filter(f"NOT sends OR (to_factor IS NOT NULL AND {receives})")
            .groupBy(
                *model_keys,
                *(
                    F.expr(f"IF(sends, to_{name}, {name}) AS {name}")
                    for name in ("factor", "level")
                ),
            )
            .agg(
                *(
                    F.expr(
                        f"sum(IF(sends, {delta_exprs.get(name, 'NULL')}, {name})) AS {name}"
                    )
                    for name in value_columns
                )
            )
        )

    def _join_links(
        self, exploded_state: DataFrame, senders: Collection[int]
    ) -> DataFrame:
        if not self._salting:
            # Join the same unfiltered edges in every step, so that the broadcast is reused.
            return join_null_safe(
                exploded_state, F.broadcast(self._links), self._sender_keys
            )
        salted_edges = self._salting.scatter(
            self._links.filter(F.col("factor").isin(*senders))
        )
        return join_null_safe(
            self._salting.replicate(exploded_state),
            salted_edges,
            [*self._sender_keys, SALT],
        )
