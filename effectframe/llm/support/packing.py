"""Greedy sequence packing into context windows, implemented as a parallel prefix scan.

Packing processes items in order. Its *state* is the remaining capacity of the current window (``room``)
and the position of that window's ``first`` item. An item that does not fit starts a new window, whose
state depends only on that item. A contiguous run of items can therefore be summarized as a state
*transition* (``stretch``), made up of its total ``tokens`` and its breakpoints (``breaks``). Each leading
item has a breakpoint with the capacity required to fit it (``need``) and the ``state`` at the end of the
run if it is the first item to overflow. Capacity never exceeds the token budget, so a transition has
bounded size however long the run is, and consecutive transitions can be composed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.llm.support.workspace import Workspace
from effectframe.operators.joins import join_null_safe

_STATE_SCHEMA = "struct<room: long, first: long>"


def window_state(remaining_capacity: Column, first_position: Column) -> Column:
    """Build the packing state from a window's remaining capacity and the position of its first item."""
    return F.struct(remaining_capacity, first_position).cast(_STATE_SCHEMA)


def initial_state() -> Column:
    """Return the packing state before the first item."""
    return window_state(F.lit(-1), F.lit(-1))


def item_transition(tokens: Column, overflow_state: Column) -> Column:
    """Build the transition for a single item, which ends in ``overflow_state`` if the item starts a new window."""
    return F.struct(
        tokens.alias("tokens"),
        F.array(_make_breakpoint(tokens, overflow_state)).alias("breaks"),
    )


def joined(transitions: Column, budget: int) -> Column:
    """Compose an array of consecutive transitions into a single equivalent transition."""

    def accumulate(acc: Column, stretch: Column) -> Column:
        shifted = F.transform(
            stretch["breaks"], lambda point: point["need"] + acc["tokens"]
        )
        thresholds = F.when(
            acc["tokens"] <= budget, F.concat(acc["needs"], shifted)
        ).otherwise(acc["needs"])
        return F.struct(
            (acc["tokens"] + stretch["tokens"]).alias("tokens"),
            thresholds.alias("needs"),
        )

    def compute_breakpoint(threshold: Column) -> Column:
        return _make_breakpoint(
            threshold,
            F.aggregate(
                transitions, window_state(threshold - 1, F.lit(-1)), _apply_transition
            ),
        )

    def finish(acc: Column) -> Column:
        thresholds = F.slice(
            acc["needs"],
            1,
            F.size(F.filter(acc["needs"], lambda threshold: threshold <= budget)) + 1,
        )
        return F.struct(
            acc["tokens"].alias("tokens"),
            F.transform(thresholds, compute_breakpoint).alias("breaks"),
        )

    initial_value = F.struct(F.lit(0), F.array()).cast(
        "struct<tokens: long, needs: array<long>>"
    )
    return F.aggregate(transitions, initial_value, accumulate, finish)


def scan_states(transitions: Column, state: Column) -> Column:
    """Return an array of ``state`` followed by the state after each transition."""

    def append_next_state(states: Column, stretch: Column) -> Column:
        return F.array_append(
            states, _apply_transition(F.element_at(states, -1), stretch)
        )

    return F.aggregate(transitions, F.array(state), append_next_state)


def compute_entry_states(
    sections: DataFrame,
    key: str,
    max_sections: int,
    fan_in: int,
    budget: int,
    workspace: Workspace,
) -> DataFrame:
    """Compute the packing ``state`` at the start of each ``section`` from the transitions in ``stretch``.

    Sections are numbered from 0 per ``key``, and no key may have more than ``max_sections``. Transitions
    are composed in groups of ``fan_in`` until a single task can scan each key, then the states are
    propagated back down the tree.
    """
    sorted_transitions = F.expr(
        "sort_array(collect_list(struct(section, stretch))).stretch AS stretches"
    )
    groups = sections.groupBy(key, F.expr(f"section div {fan_in} AS group")).agg(
        sorted_transitions
    )
    groups = workspace.store(groups.withColumnRenamed("group", "section"))
    if max_sections <= fan_in:
        groups_with_state = groups.withColumn("state", initial_state())
    else:
        parent_sections = groups.select(
            key, "section", joined(F.col("stretches"), budget).alias("stretch")
        )
        parent_states = compute_entry_states(
            parent_sections,
            key,
            math.ceil(max_sections / fan_in),
            fan_in,
            budget,
            workspace,
        )
        groups_with_state = join_null_safe(groups, parent_states, [key, "section"])
    states = F.slice(
        scan_states(F.col("stretches"), F.col("state")), 1, F.size("stretches")
    )
    exploded = groups_with_state.select(
        key, "section", F.posexplode(states).alias("place", "state")
    )
    return exploded.selectExpr(key, f"section * {fan_in} + place AS section", "state")


def _make_breakpoint(threshold: Column, state: Column) -> Column:
    return F.struct(threshold.alias("need"), state.alias("state"))


def _apply_transition(state: Column, stretch: Column) -> Column:
    """Return the state after a transition, using binary search to count the breakpoints that fit in the window."""
    breakpoints = stretch["breaks"]

    def search_step(n_fitting: Column, bit: Column) -> Column:
        candidate = n_fitting + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.get(breakpoints, candidate - 1)["need"] <= state["room"], candidate
        ).otherwise(n_fitting)

    n_fitting = F.aggregate(
        F.sequence(F.ceil(F.log2(F.size(breakpoints))).cast("int"), F.lit(0)),
        F.lit(0),
        search_step,
    )
    no_overflow_state = window_state(state["room"] - stretch["tokens"], state["first"])
    return F.coalesce(F.get(breakpoints, n_fitting)["state"], no_overflow_state)
