"""Registry of the named queries that the CLI can list and run."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from effectframe.plans import (
    charts,
    cleaning,
    diagnostics,
    effects,
    experiments,
    leaderboards,
    learned,
    loading,
    profiles,
    splits,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

# Listed in analysis workflow order. Every public function in these modules is registered as a query.
TOPICS = (
    loading,
    cleaning,
    charts,
    profiles,
    splits,
    effects,
    leaderboards,
    experiments,
    diagnostics,
    learned,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Every query under its module and function name, such as ``charts.tier_frequency``."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def describe_query(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).partition("\n")[0]
