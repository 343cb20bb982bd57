"""Queries that run each operator with production settings on a directory of tables and report counts and digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectframe.functions.aggregates import value_where
from effectframe.llm import presets
from effectframe.llm.chat import extract_loss_texts, parse_turns
from effectframe.llm.clustering import assign_clusters, describe_clusters, fit_clusters
from effectframe.llm.decontamination import decontaminate
from effectframe.llm.divergence import (
    count_terms,
    distinctive_terms,
    source_divergences,
)
from effectframe.llm.language import Vocabulary, identify_languages, train_languages
from effectframe.llm.line_dedup import remove_common_lines
from effectframe.llm.lz_dedup import remove_repeated_passages
from effectframe.llm.mixing import mix_sources
from effectframe.llm.near_dedup import classify_near_duplicates
from effectframe.llm.neighbours import build_index, find_nearest_neighbours
from effectframe.llm.sharding import assign_shards, add_shard, place
from effectframe.llm.suffix_dedup import remove_repeated_bytes
from effectframe.llm.support.rows import utf8_bytes
from effectframe.llm.tables import is_held_out, read
from effectframe.llm.toxicity import score_toxicity, train_toxicity
from effectframe.operators.snapshot import checkpoint


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once in the corpus and report per-document statistics."""
    deduplicated = remove_repeated_bytes(
        read(spark, tables_dir, "documents").select("doc_id", "text"), min_bytes=200
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every 50-word passage that appears in an earlier document and report per-document statistics."""
    deduplicated = remove_repeated_passages(
        read(spark, tables_dir, "documents").select("doc_id", "text"), min_words=50
    )
    normalised_text = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every line that appears in at least 10 documents and report per-document statistics."""
    cleaned = remove_common_lines(
        read(spark, tables_dir, "documents").select("doc_id", "text"), min_documents=10
    )
    n_dropped = F.size("dropped_lines").cast("long").alias("n_dropped")
    return cleaned.select(
        "doc_id", "n_lines", n_dropped, F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate class, at a weighted Jaccard threshold of 0.8."""
    classified = classify_near_duplicates(
        read(spark, tables_dir, "documents").select("doc_id", "text")
    )
    return classified.select("doc_id", "class_id")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many words of each document fall in a 10-gram shared with a benchmark item, and which items match."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return decontaminate(
        docs, read(spark, tables_dir, "benchmark"), min_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third of the corpus."""
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", "text", is_held_out().alias("held_out")
    )
    model = train_toxicity(
        docs, read(spark, tables_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("toxicity") >= presets.TOXICITY_THRESHOLD).cast("int")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        "held_out",
        F.col("toxicity").alias("score"),
        predicted.alias("predicted"),
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out third of the corpus."""
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out().alias("held_out")
    )
    model = train_languages(docs.filter("NOT held_out"), Vocabulary.load())
    return identify_languages(docs, model).selectExpr(
        "doc_id", "held_out", "lang_pred", "lang_score AS score"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized data mix capped at three epochs."""
    docs = read(spark, tables_dir, "documents")
    return mix_sources(docs, presets.build_cyclic_weights(docs), max_epochs=3).summary()


def shard_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards by id, and report its shard after adding one more."""
    text = F.coalesce(utf8_bytes("text"), F.lit(b""))
    docs = read(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + presets.RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = place(F.col("doc_id"), add_shard(presets.SHARDS)).alias(
        "grown_shard"
    )
    return assign_shards(docs, presets.SHARDS).select(
        *docs.columns, "shard", "slot", rebalanced_shard, "region", "rack"
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read(spark, tables_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each valid embedding to one of 40 clusters after five k-means iterations and report the inertia."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = fit_clusters(
        vectors, n_clusters=40, length=64, n_rounds=5, scale=256, seed=2
    )
    assigned = checkpoint(assign_clusters(vectors, model).drop("embedding"))
    digest = F.sha2(
        F.array_join(F.col("centroid").cast("array<string>"), ","), 256
    ).alias("centroid_sha256")
    clusters = describe_clusters(assigned, model).select(
        "cluster", "cluster_inertia", "inertia", digest
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        *assigned.columns, *clusters.columns[1:]
    )


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each source's divergence from every other source and its 10 most overrepresented terms, per language."""
    term_counts = count_terms(read(spark, tables_dir, "documents"), min_documents=10)
    pairs = source_divergences(term_counts).selectExpr(
        "lang", "source", "'pair'", "other", "divergence", "rank"
    )
    terms = distinctive_terms(term_counts, n_best=10).selectExpr(
        "lang", "source", "'term'", "term", "divergence", "rank"
    )
    return pairs.union(terms).toDF("lang", "source", "part", "item", "value", "rank")


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse the output of ``format_chats`` and compute digests of each conversation's turns and loss-span text.

    SHA-256 does not support partial aggregation, so unlike formatting, this audit holds each hashed text in a single row.
    """
    new_turns = F.slice(
        parse_turns(F.col("text")), F.col("n_repeated") + 1, F.col("n_new")
    )
    lines = F.transform(
        new_turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    loss_text = F.array_join(extract_loss_texts(F.col("text"), F.col("loss_spans")), "")
    parts = windows.withColumns(
        {"lines": lines, "masked": loss_text, "n_chars": F.length("text")}
    ).selectExpr(
        "*",
        "stack(2, 'turns', size(lines), array_join(lines, ''), 'loss', length(masked), masked) AS (kind, n, part)",
    )

    def compute_digests(df: DataFrame, *keys: str) -> DataFrame:
        ordered_text = F.expr(
            "array_join(sort_array(collect_list(struct(first_turn, part))).part, '')"
        )
        sums = (F.sum(name).alias(name) for name in ("n", "n_chars"))
        digests_by_kind = df.groupBy(*keys, "kind").agg(
            F.sha2(ordered_text, 256).alias("digest"), *sums
        )
        pivoted = digests_by_kind.groupBy(*keys).agg(
            value_where("n", kind="turns").alias("n_turns"),
            value_where("digest", kind="turns").alias("turns_sha256"),
            value_where("n", kind="loss").alias("loss_chars"),
            value_where("digest", kind="loss").alias("loss_sha256"),
            F.max("n_chars").alias("formatted_chars"),
        )
        return pivoted.drop(*keys[1:])

    # The windows of an unsplit conversation are already in one partition, so only split conversations are reshuffled.
    unsplit_digests = compute_digests(
        parts.filter("NOT is_split"), "conv_id", "section", "is_split"
    )
    return unsplit_digests.union(compute_digests(parts.filter("is_split"), "conv_id"))
