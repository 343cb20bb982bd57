"""Equal-width histograms with right-closed bins centred on multiples of the bin width."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import double_sql
from effectframe.operators.joins import fill_missing_groups
from effectframe.operators.snapshot import create_snapshot

# Fallback bin width for a column whose values are all equal.
CONSTANT_COLUMN_BIN_WIDTH = 0.1

# Values up to this many bin widths above an edge are treated as equal to the edge.
EDGE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class _BinSpec:
    """Bins of equal ``width`` that start at ``origin`` and are numbered from 1."""

    origin: float
    width: float

    def bin_sql(self, value: str) -> str:
        """Return SQL for a value's bin number, which is null for a null value."""
        scaled_offset = (
            f"({value} - {double_sql(self.origin)}) / {double_sql(self.width)}"
        )
        return f"IF({value} IS NULL, NULL, greatest(1, ceil({scaled_offset} - {double_sql(EDGE_TOLERANCE)})))"

    def bins_upto(self, max_value: float) -> Iterator[dict[str, float]]:
        """Yield the number and edges of each bin, up to the one containing ``max_value``."""
        n_bins = max(
            1, math.ceil((max_value - self.origin) / self.width - EDGE_TOLERANCE)
        )
        for bin_number in range(1, n_bins + 1):
            lower = self.origin + (bin_number - 1) * self.width
            upper = self.origin + bin_number * self.width
            yield {"bin": bin_number, "lower_edge": lower, "upper_edge": upper}


@dataclass(frozen=True)
class HistogramSpec:
    """A histogram's ``value`` expression and either its number of ``bins`` or a fixed bin ``width``."""

    value: Column
    bins: int = 10
    width: float | None = None

    def __post_init__(self) -> None:
        if self.bins < 2 or (self.width is not None and self.width <= 0):
            raise ValueError(
                "A histogram needs at least two bins and a positive width."
            )

    def axis(self, min_value: float, max_value: float) -> _BinSpec:
        """Return the bin spec for values from ``min_value`` to ``max_value``."""
        width = (
            self.width
            or (max_value - min_value) / (self.bins - 1)
            or CONSTANT_COLUMN_BIN_WIDTH
        )
        return _BinSpec(
            width / 2 + math.floor((min_value - width / 2) / width) * width, width
        )


def compute_histograms(
    df: DataFrame, specs: Mapping[str, HistogramSpec], values_repeat: bool = False
) -> DataFrame:
    """Return one row per ``chart`` and ``bin`` with its edges and ``n_rows``, including empty bins.

    The input is scanned twice regardless of the number of charts: once for the ranges and once for
    the counts. For low-cardinality data, set ``values_repeat`` to pre-aggregate the distinct values
    in a single scan, which is cheaper and gives the same result. Nulls are ignored, and a chart
    with no values produces no rows.
    """
    columns = [f"value_{index}" for index in range(len(specs))]
    values_df = df.select(*(spec.value.cast("double") for spec in specs.values())).toDF(
        *columns
    )
    min_max = F.array(
        *(F.expr(f"array(min({column}), max({column}))") for column in columns)
    )
    if values_repeat:
        snapshot = create_snapshot(
            values_df.groupBy(*columns).agg(F.expr("count(*) AS n")), ranges=min_max
        )
        values_df = snapshot.frame
        ranges = snapshot.totals["ranges"]
    else:
        values_df, ranges = (
            values_df.withColumn("n", F.lit(1)),
            values_df.agg(min_max).first()[0],
        )

    bin_exprs, bin_rows = [], []
    for (name, spec), column, (min_value, max_value) in zip(
        specs.items(), columns, ranges, strict=True
    ):
        if min_value is not None:
            bin_spec = spec.axis(min_value, max_value)
            bin_rows += [
                {"slot": len(bin_exprs), "chart": name, **edges}
                for edges in bin_spec.bins_upto(max_value)
            ]
            bin_exprs.append(bin_spec.bin_sql(column))

    counts_df = (
        values_df.selectExpr(
            "n",
            f"posexplode(CAST(array({', '.join(bin_exprs)}) AS array<int>)) AS (slot, bin)",
        )
        .filter("bin IS NOT NULL")
        .groupBy("slot", "bin")
        .agg(F.expr("sum(n) AS n_rows"))
    )
    schema = "slot int, chart string, bin int, lower_edge double, upper_edge double"
    return fill_missing_groups(counts_df, ["slot", "bin"], bin_rows, schema).selectExpr(
        "chart", "bin", "lower_edge", "upper_edge", "coalesce(n_rows, 0) AS n_rows"
    )
