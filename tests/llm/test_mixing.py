"""Test source mixing against sequential Sainte-Lague apportionment of blocks."""

import math
from collections import Counter

import pytest

from effectframe.llm import presets, queries
from effectframe.llm.mixing import mix_sources
from effectframe.llm.tables import read
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    assert_no_python_udfs,
    random_text,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"


def capped_targets(sizes, weights):
    """Allocate the total word count by weight, redistributing until no target exceeds three times its source's size."""
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        words_per_weight = remaining / sum(
            weights.get(source, 0) for source in sizes.keys() - capped
        )
        targets = {
            source: weights.get(source, 0) * words_per_weight for source in sizes
        }
        targets |= {source: 3 * sizes[source] for source in capped}
        if not (
            over_cap := {
                source for source, size in sizes.items() if targets[source] > 3 * size
            }
        ):
            return targets
        capped |= over_cap


def sum_by_source(rows, column):
    totals = Counter()
    for row in rows:
        totals[row.source] += row[column]
    return totals


@pytest.fixture(scope="module")
def odd_mix(spark):
    rows = [(n, random_text(n, 5 + n % 40), "hot") for n in range(300)] + [
        (300 + n, random_text(n, 20), "b") for n in range(90)
    ]
    rows += [
        (400, random_text(1, 50), None),
        (401, None, "b"),
        (402, " ", "blank"),
        (403, random_text(2, 4000), "long"),
    ]
    rows += [
        (404, "a b c", "tiny"),
        (404, "a b c", "tiny"),
        (None, "d e", "tiny"),
        (405, random_text(3, 30), "unweighted"),
    ]
    weights = {"hot": 1, "b": 2, None: 3, "blank": 1, "long": 1, "tiny": 2, "absent": 5}
    docs = with_clashing_columns(table(spark, rows, SCHEMA), "size", "taken")
    weight_table = table(spark, weights.items(), "source string, weight int")
    mix_kwargs = {"weights": weight_table, "n_shards": 7, "blocks_per_shard": 50}
    return docs, weights, mix_kwargs, mix_sources(docs, **mix_kwargs)


def assert_sequential_apportionment(mix, summary, weights, n_shards):
    sizes = sum_by_source(summary, "size")
    targets = {row.source: row.target for row in summary}
    assert targets == pytest.approx(capped_targets(sizes, weights))

    n_blocks = round(round(sum(targets.values())) / mix.block_words)
    block_counts = Counter()
    quotas = Counter()
    for block in range(n_blocks):
        eligible = [
            source
            for source in targets
            if block_counts[source] * mix.block_words < 3 * sizes[source]
        ]
        selected = min(
            eligible,
            key=lambda source: (
                -targets[source] / (2 * block_counts[source] + 1),
                source is None,
                source,
            ),
        )
        block_counts[selected] += 1
        quotas[block * n_shards // n_blocks, selected] += 1
    assert {
        (row.shard, row.source): row.n_blocks for row in mix.quotas().collect()
    } == quotas
    expected_words = {
        source: min(block_counts[source] * mix.block_words, 3 * sizes[source])
        for source in sizes
    }
    assert sum_by_source(summary, "taken") == expected_words


def count_words_by(rows, *columns):
    totals = Counter()
    for row in rows:
        totals[tuple(row[column] for column in columns)] += len(row.text.split())
    return totals


def test_quotas_match_sequential_apportionment(odd_mix):
    _, weights, _, mix = odd_mix
    assert_sequential_apportionment(mix, mix.summary().collect(), weights, n_shards=7)


def test_pieces_and_documents_match_summary(odd_mix):
    docs, _, _, mix = odd_mix
    summary = mix.summary().collect()
    sampled_words = Counter()
    piece_words = Counter()
    copy_counts = Counter()
    assert len(summary) == docs.count() and all(
        0 <= row.taken <= 3 * row["size"] for row in summary
    )
    for row in summary:
        sampled_words[(row.doc_id,)] += row.taken
        copy_counts[row.doc_id] += math.ceil(row.taken / max(row["size"], 1))
    for piece in mix.pieces().collect():
        piece_words[(piece.doc_id,)] += piece.end_word - piece.first_word
    assert piece_words == sampled_words

    mixed = mix.documents()
    texts = {row.doc_id: row.text for row in docs.collect()}
    rows = mixed.collect()
    assert (
        mixed.columns == docs.columns
        and Counter(row.doc_id for row in rows) == copy_counts
    )
    assert count_words_by(rows, "doc_id") == sampled_words and all(
        texts[row.doc_id].startswith(row.text) for row in rows
    )
    assert (
        copy_counts[404],
        copy_counts[None],
        copy_counts[401],
        copy_counts[405],
    ) == (6, 3, 0, 0)
    assert_clashing_columns_survive(mixed)
    assert_no_python_udfs(mixed)


def test_shards_match_quotas_and_reassemble_into_documents(odd_mix):
    *_, mix = odd_mix
    rows = mix.sharded().collect()
    quotas = {
        (row.shard, row.source): row.n_blocks * mix.block_words
        for row in mix.quotas().collect()
    }
    assert count_words_by(rows, "shard", "source") == quotas
    pieces = sorted(
        (row.epoch, row.shard, row.text) for row in rows if row.doc_id == 403
    )
    doc_texts = sorted(
        (row.text for row in mix.documents().filter("doc_id = 403").collect()),
        key=len,
        reverse=True,
    )
    assert len(pieces) >= 7 and "".join(text for *_, text in pieces) == "".join(
        doc_texts
    )


def test_code_paths_for_many_sources_produce_same_mix(large_spark, odd_mix):
    docs, _, mix_kwargs, mix = odd_mix
    docs, weights = (
        large_spark.createDataFrame(df.toArrow())
        for df in (docs, mix_kwargs["weights"])
    )
    large_mix = mix_sources(docs, **mix_kwargs | {"weights": weights})
    assert Counter(large_mix.pieces().collect()) == Counter(mix.pieces().collect())


def test_sampling_depends_on_seed_not_partitioning(odd_mix):
    docs, _, mix_kwargs, mix = odd_mix
    baseline = Counter(mix.summary().collect())
    assert (
        Counter(mix_sources(docs.repartition(3), **mix_kwargs).summary().collect())
        == baseline
    )
    assert (
        Counter(mix_sources(docs, seed=1, **mix_kwargs).summary().collect()) != baseline
    )


def mix_with_source_sizes(spark, sizes, weights, **options):
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    weight_table = table(spark, weights.items(), "source string, weight double")
    return mix_sources(table(spark, rows, SCHEMA), weight_table, **options)


def test_tiny_source_meets_target_despite_size_skew(spark):
    mix = mix_with_source_sizes(
        spark, {"large": 1_000_000, "tiny": 2}, {"large": 1, "tiny": 1}
    )
    assert sum_by_source(mix.summary().collect(), "taken") == {
        "large": 999_996,
        "tiny": 6,
    }
    assert Counter(row.source for row in mix.documents().collect()) == {
        "large": 1,
        "tiny": 3,
    }
    assert (
        mix.block_words == 1 and mix.quotas().count() == mix.pieces().count() == 40 + 6
    )


def test_truncation_preserves_whitespace_and_updates_length(spark):
    docs = table(
        spark, [(1, " \né\u00a0a\t\tb 😀\r\nd ", "x", 0)], f"{SCHEMA}, length int"
    )
    mix = mix_sources(
        docs, table(spark, [("x", 1)], "source string, weight int"), budget=7
    )
    assert sorted(mix.documents("length").collect()) == [
        (1, " \né\u00a0a\t\tb 😀", "x", 10),
        *docs.collect(),
    ]


def test_all_long_tail_sources_meet_their_targets(spark):
    sizes = {f"site {n}": 3 for n in range(45_000)}
    assert (
        sum_by_source(
            mix_with_source_sizes(spark, sizes, dict.fromkeys(sizes, 1))
            .summary()
            .collect(),
            "taken",
        )
        == sizes
    )


def test_reallocates_blocks_of_exhausted_source_to_next_highest_quotients(spark):
    sizes = {"used up": 20_000} | {f"site {n}": 1000 for n in range(10)}
    weights = dict.fromkeys(sizes, 1) | {"used up": 1000}
    mix = mix_with_source_sizes(
        spark, sizes, weights, budget=70_040, n_shards=2, blocks_per_shard=5
    )
    expected_blocks = {"used up": 6000} | {
        f"site {n}": 100 + (n < 4) for n in range(10)
    }
    assert (
        mix.block_words == 10
        and sum_by_source(mix.quotas().collect(), "n_blocks") == expected_blocks
    )
    assert sum_by_source(mix.summary().collect(), "taken") == {
        source: 10 * n for source, n in expected_blocks.items()
    }
    pieces = (
        mix.pieces().selectExpr("source", "end_word - first_word AS words").collect()
    )
    assert sum_by_source(pieces, "words") == {
        source: 10 * n for source, n in expected_blocks.items()
    }


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_input_without_words_returns_empty_mix(spark, rows):
    mix = mix_sources(
        table(spark, rows, SCHEMA),
        table(spark, [("a", 1)], "source string, weight int"),
    )
    assert [row.taken for row in mix.summary().collect()] == [0] * len(rows)
    assert mix.documents().count() == mix.quotas().count() == 0


def test_query_meets_targets_and_matches_sequential_apportionment(spark, small_tables):
    rows = queries.source_mix(spark, small_tables).collect()
    sizes = sum_by_source(rows, "size")
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    targets = capped_targets(sizes, weights)
    docs = read(spark, small_tables, "documents")
    n_words = {row.doc_id: len(row.text.encode().split()) for row in docs.collect()}
    assert {row.doc_id: row["size"] for row in rows} == n_words
    assert_sequential_apportionment(
        mix_sources(docs, presets.build_cyclic_weights(docs)),
        rows,
        weights,
        n_shards=40,
    )
    assert all(
        (row.source_size, row.target)
        == (sizes[row.source], pytest.approx(targets[row.source]))
        for row in rows
    )
    assert sum_by_source(rows, "taken") == pytest.approx(targets, abs=3)
