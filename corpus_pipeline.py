"""Build a sharded training data mix from a directory of raw documents.

    spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR

Each stage reads the previous stage's output and is materialised as Parquet, so losing an
executor only requires recomputing the current stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectframe.llm import presets
from effectframe.llm.decontamination import decontaminate
from effectframe.llm.mixing import mix_sources
from effectframe.llm.near_dedup import drop_near_duplicates
from effectframe.llm.sharding import assign_shards, write_shards
from effectframe.llm.support.rows import pack_columns, unpack_columns
from effectframe.llm.support.workspace import Workspace
from effectframe.llm.tables import is_held_out, read
from effectframe.llm.toxicity import score_toxicity, train_toxicity
from effectframe.settings import create_session_builder
from effectframe.sources.store import scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those it classifies as toxic.

    The score depends only on a row's full text, so duplicate rows get the same result. Null and empty texts
    score the same as a text with no informative n-grams. A score equal to the threshold counts as toxic.
    """
    model = train_toxicity(docs, read(spark, sf_dir, "labels").filter(~is_held_out()))
    return unpack_columns(
        score_toxicity(_pack_filter_inputs(docs), model).filter(
            F.col("toxicity") < presets.TOXICITY_THRESHOLD
        )
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Comparison uses the full text. Repeated rows count as duplicates, as do all texts with no words.
    Rows with null text are always kept, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item, since the text around a question often leaks its answer.

    The check depends only on a row's full text. Null and empty texts are kept, and an empty benchmark drops nothing.
    """
    return unpack_columns(
        decontaminate(
            _pack_filter_inputs(docs), read(spark, sf_dir, "benchmark")
        ).filter("NOT contaminated")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source's share of the words matches its weight.

    The copy that reaches a source's word budget is truncated there, so even a source with a single very
    long text meets its target. Documents with no words are dropped. Null is treated as a regular source,
    duplicate rows count once per occurrence, and apportionment ties go to the source that sorts first.
    """
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return mix_sources(
        docs, presets.build_cyclic_weights(docs), n_shards=len(presets.SHARDS)
    ).documents(length_column)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a region, rack, shard and slot.

    No rows are dropped. Rows with the same id, including null, go to the same shard and get distinct slots.
    """
    return assign_shards(docs, presets.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a directory that also contains ``labels`` and ``benchmark``.

    All columns pass through, but the four sharding columns overwrite input columns of the same name.
    Null texts pass the filters and are dropped during mixing, like all texts with no words. Repeated rows
    are deduplicated. Null ids and sources are kept, and every stage returns empty output for empty input.
    """
    docs = read(spark, sf_dir, "documents")
    with Workspace(spark, "corpus-pipeline") as workspace:
        for stage_number, (_, stage) in enumerate(STAGES, start=1):
            write = workspace.store if stage_number < len(STAGES) else workspace.keep
            with scratch_scope(spark):
                docs = write(stage(spark, docs, sf_dir))
    return docs


def _pack_filter_inputs(docs: DataFrame) -> DataFrame:
    """Select the filter inputs and pack the original row so that filter outputs cannot overwrite its columns."""
    return pack_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables_dir",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    options = parser.parse_args()
    session = create_session_builder("corpus-pipeline").getOrCreate()
    with scratch_scope(session):
        write_shards(run(session, options.tables_dir), options.output_dir)
