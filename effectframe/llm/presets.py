"""Production settings shared by the queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectframe.llm.sharding import build_uniform_topology
from effectframe.operators.ordering import add_running_totals
from effectframe.operators.snapshot import create_snapshot

TOXICITY_THRESHOLD = 0.7

SHARDS = build_uniform_topology(n_regions=2, racks_per_region=4, shards_per_rack=5)

# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3 to the distinct sources, sorted by code point with nulls last."""
    sources = create_snapshot(docs.select("source", F.lit(1).alias("place")).distinct())
    ranked_sources = add_running_totals(
        sources, [], [F.asc_nulls_last("source")], ["place"]
    )
    return ranked_sources.selectExpr("source", "(place_upto - 1) % 3 + 1 AS weight")
