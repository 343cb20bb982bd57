"""Test BagMinHash signatures, and check near-duplicate classes against an all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from effectframe.llm import near_dedup, queries
from effectframe.llm.bag_minhash import Multisets, compute_signatures
from effectframe.llm.near_dedup import (
    SimilarityConfig,
    classify_near_duplicates,
    drop_near_duplicates,
)
from effectframe.llm.tables import read
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)


def brute_force(rows, threshold=Fraction(4, 5)):
    """Map each document ID to its class ID. Assumes unique IDs and at least one word per text."""
    bags, classes = {}, {doc_id: doc_id for doc_id, _ in rows}
    for doc_id, text in rows:
        words = text.encode().split()
        bags[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
    for left, right in combinations(bags, 2):
        shared = bags[left].keys() & bags[right].keys()
        overlap = sum(
            min(bags[left][shingle], bags[right][shingle]) for shingle in shared
        )
        if overlap >= threshold * (bags[left].total() + bags[right].total() - overlap):
            low, high = sorted([classes[left], classes[right]])
            classes = {
                doc_id: low if class_id == high else class_id
                for doc_id, class_id in classes.items()
            }
    return classes


def signature_of(weights, seed, size=128):
    """Compute one signature per row of ``weights``, treating each row as a multiset over the same random elements."""
    weights = np.array(weights)
    elements = np.random.default_rng(seed).integers(
        1 << 64, size=weights.shape[1], dtype=np.uint64
    )
    rows, columns = np.nonzero(weights)
    return compute_signatures(
        Multisets(len(weights), rows, elements[columns], weights[rows, columns]), size
    )


@pytest.mark.parametrize(
    "weights",
    [
        [[1], [3]],
        [[5, 0, 2], [7, 1, 2]],
        [[1000, 3], [777, 40]],
        [[1] * 90 + [0] * 10, [0] * 10 + [1] * 90],
    ],
)
def test_signature_components_independently_estimate_weighted_jaccard(weights):
    similarity = np.min(weights, axis=0).sum() / np.max(weights, axis=0).sum()
    estimates = [np.equal(*signature_of(weights, seed)).mean() for seed in range(300)]
    variance = similarity * (1 - similarity) / 128
    assert np.mean(estimates) == pytest.approx(
        similarity, abs=4 * (variance / 300) ** 0.5
    )
    assert np.var(estimates) == pytest.approx(variance, rel=0.3)


def test_signature_is_independent_of_other_multisets_in_batch():
    batch_signatures = signature_of([[2, 1, 0], [0, 0, 0], [900, 4, 70]], seed=1)
    assert (batch_signatures[0] == signature_of([[2, 1, 0]], seed=1)[0]).all()


@pytest.mark.parametrize("tile_shingles", [500_000, 1500])
def test_borderline_pairs_match_brute_force_for_any_tile_size(spark, tile_shingles):
    base = random_text(1, 150)
    boilerplate = random_text(2, 60)
    texts = [replace_random_words(base, seed, 1 + seed % 5) for seed in range(60)] + [
        random_text(3, 40)
    ] * 300
    texts += [
        f"{boilerplate} {random_text(seed, 2 + seed % 30)}" for seed in range(100, 160)
    ]
    texts += [random_text(4, 120)]
    for seed in range(12):
        texts.append(replace_random_words(texts[-1], seed, 2))
    rows = list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    actual = classify_near_duplicates(
        documents(spark, rows), SimilarityConfig(tile_shingles=tile_shingles)
    ).collect()
    expected = brute_force(rows)
    assert {row.doc_id: row.class_id for row in actual} == expected
    assert {row.class_id: row.class_size for row in actual} == Counter(
        expected.values()
    )


@pytest.mark.parametrize(
    ("threshold", "bands"),
    [(1.0, (1, 128)), (0.8, (32, 4)), (0.5, (64, 2)), (0.05, (315, 1))],
)
def test_selects_largest_band_size_within_miss_rate(threshold, bands):
    config = SimilarityConfig(threshold).with_bands_for(1e-7)
    assert (config.n_bands, config.band_size) == bands and config.miss_rate <= 1e-7


def test_lower_threshold_matches_heavily_edited_copies_without_false_positives(spark):
    # Each text has a copy with up to 24 of its 200 words changed.
    rows = [
        (n, replace_random_words(random_text(n // 2, 200), n, n % 2 * (1 + n // 8)))
        for n in range(192)
    ]
    actual = classify_near_duplicates(
        documents(spark, rows), SimilarityConfig(0.5).with_bands_for(1e-7)
    ).collect()
    classes = {row.doc_id: row.class_id for row in actual}
    assert classes == brute_force(rows, Fraction(1, 2))
    assert all(classes[n] == n - n % 2 for n in range(104)) and classes[191] == 191


@pytest.fixture
def copies(monkeypatch):
    """Record the number of text-to-tile assignments in each verification pass."""
    counts = []
    original_verify = near_dedup._SimilarityJoin._verify

    def verify_spy(similarity_join, texts):
        counts.append(texts.selectExpr("zeroifnull(sum(size(tiles)))").first()[0])
        return original_verify(similarity_join, texts)

    monkeypatch.setattr(near_dedup._SimilarityJoin, "_verify", verify_spy)
    return counts


def test_templated_pages_are_compared_only_when_sharing_rare_shingles(spark, copies):
    # Every field recurs in a few pages. Two pages are near-duplicates only if they share a field.
    template = random_text(1, 100)
    fields = np.random.default_rng(0).integers(100, 1500, size=(800, 2)).tolist()
    rows = [
        (
            n,
            f"{random_text(prefix_seed, 7)} {template} {random_text(-suffix_seed - 9000, 7)}",
        )
        for n, (prefix_seed, suffix_seed) in enumerate(fields)
    ]
    actual = classify_near_duplicates(
        documents(spark, rows), SimilarityConfig(tile_shingles=3000)
    ).collect()
    expected = brute_force(rows)
    assert {row.doc_id: row.class_id for row in actual} == expected and 100 < len(
        set(expected.values())
    ) < 700
    assert len(copies) == 2 and copies[-1] < 5 * len(rows)


def test_pages_with_only_frequent_shingles_match_brute_force(spark):
    template = random_text(1, 80)
    fields = np.random.default_rng(0).integers(20, size=(500, 3)) + [100, 200, 300]
    rows = [
        (n, " ".join([template, *(random_text(field, 8) for field in page_fields)]))
        for n, page_fields in enumerate(fields.tolist())
    ]
    actual = classify_near_duplicates(
        documents(spark, rows), SimilarityConfig(tile_shingles=2000)
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == brute_force(rows)


def test_long_chain_of_borderline_pairs_matches_brute_force_without_comparing_all_blocks(
    spark, copies
):
    words = random_text(1, 8000).split()
    rng = np.random.default_rng(0)
    chain = [
        " ".join(words[start : start + 100])
        for start in np.cumsum(rng.integers(6, 15, 500))
    ]
    # Attach a dense cluster to the end of the chain, and add a small disconnected cluster.
    dense = [replace_random_words(chain[-1], seed, 1 + seed % 3) for seed in range(40)]
    disconnected = [
        replace_random_words(random_text(2, 100), seed, 1 + seed % 3)
        for seed in range(20)
    ]
    rows = list(enumerate([*chain, *dense, *disconnected]))
    actual = classify_near_duplicates(
        documents(spark, rows), SimilarityConfig(tile_shingles=1500)
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == brute_force(rows)
    assert len(copies) == 2 and copies[-1] < 10 * len(rows)


def test_classifies_edge_case_rows_and_keeps_one_per_class(spark):
    long_text = random_text(1, 200_000)
    classes = [
        [(1, None)],
        [(2, None)],
        [(3, ""), (4, " \n")],
        [(5, "two words"), (6, "two\twords")],
        [(7, "Two words")],
        [(8, "la " * 104), (9, "la " * 84)],
        [(10, "la " * 60)],
        [
            (11, random_text(2, 30)),
            (11, random_text(2, 30)),
            (None, random_text(2, 30)),
        ],
        [(11, random_text(3, 30))],
        [(None, random_text(4, 30))],
        [(-12, long_text), (13, replace_random_words(long_text, 1, 100))],
    ]
    docs = with_clashing_columns(
        documents(spark, [row for rows in classes for row in rows]), "class_id"
    )
    classified = classify_near_duplicates(docs)
    expected = Counter(
        (*row, rows[0][0], len(rows)) for rows in classes for row in rows
    )
    assert (
        Counter(
            map(
                tuple,
                classified.select("doc_id", "text", "class_id", "class_size").collect(),
            )
        )
        == expected
    )
    assert_clashing_columns_survive(classified)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in deduplicated.collect()) == Counter(
        rows[0] for rows in classes
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_tables):
    expected = brute_force(
        read(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    actual = queries.near_duplicate_classes(spark, small_tables).collect()
    assert {row.doc_id: row.class_id for row in actual} == expected
