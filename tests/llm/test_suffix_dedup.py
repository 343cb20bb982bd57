"""Test suffix-array deduplication against a brute-force sliding-window count."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from effectframe.llm import queries
from effectframe.llm.suffix_dedup import (
    compute_lcp_array,
    remove_repeated_bytes,
    sort_suffixes,
)
from effectframe.llm.tables import read
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)


def brute_force(texts, window_size):
    """Return the number of removed spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    results = []
    for text in texts:
        removed_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                removed_mask[start : start + window_size] = b"\1" * window_size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        results.append(((b"\0" + removed_mask).count(b"\0\1"), kept_bytes))
    return results


def assert_matches_brute_force(spark, rows, window_size, **options):
    actual = remove_repeated_bytes(
        documents(spark, rows), window_size, **options
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row, (n_spans, kept_bytes) in zip(
        actual, brute_force([row.text for row in actual], window_size)
    ):
        assert (
            len(row.removed_spans),
            row.kept_bytes,
            row.n_bytes - row.n_removed,
        ) == (n_spans, kept_bytes, len(kept_bytes))
    return {row.doc_id: row for row in actual}


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=6, max_size=80),
    st.integers(1, 6),
)
def test_two_stage_suffix_sort_matches_naive_sort(values, depth):
    data = np.array(values, np.uint8)
    n_suffixes = len(values) - depth + 1
    suffix_array = sort_suffixes(data, np.array([0]), np.array([n_suffixes]), depth)
    prefixes = [values[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(n_suffixes)) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        max(n for n in range(depth + 1) if a[:n] == b[:n])
        for a, b in zip(prefixes, prefixes[1:])
    ]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize("block_passages", [4096, 3])
def test_edge_cases_match_brute_force_for_any_block_size(spark, block_passages):
    base_text = random_text(1, 120)
    passage = random_text(2, 15)
    rows = [(n, replace_random_words(base_text, n, 3)) for n in range(12)]
    rows += [
        (100 + n, f"{random_text(100 + n, 20)} {passage} {random_text(200 + n, n)}")
        for n in range(12)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, "short"),
        (203, "a" * 41),
        (204, "b" * 40),
        (205, "ab\0" * 300),
    ]
    rows += [
        (206, random_text(3, 30) * 2),
        (207, random_text(4, 30)),
        (207, random_text(4, 30)),
        (207, random_text(5, 30)),
    ]
    rows += [
        (None, random_text(6, 30)),
        (None, passage),
        (-5, "c" * 39),
        (-4, "c" * 39),
    ]
    rows_by_id = assert_matches_brute_force(
        spark, rows, 40, block_passages=block_passages
    )
    assert [rows_by_id[doc_id].n_removed for doc_id in (200, 203, 204, -5)] == [
        0,
        41,
        0,
        0,
    ]


def test_removes_duplicates_across_chunk_boundaries(spark):
    long_text = random_text(7, 190_000)
    boundary_text = long_text.encode()[(1 << 20) - 300 : (1 << 20) + 300].decode(
        errors="ignore"
    )
    rows_by_id = assert_matches_brute_force(
        spark, [(1, long_text), (2, boundary_text), (3, long_text[-250:])], 200
    )
    assert len(rows_by_id[1].removed_spans) == 2


def test_drops_partial_utf8_characters_and_preserves_other_columns(spark):
    docs = with_clashing_columns(
        documents(spark, [(1, "x shared é!"), (2, "y shared è?")]), "n_bytes"
    )
    result = remove_repeated_bytes(docs, 6).orderBy("doc_id")
    assert [(row.kept_bytes, row.kept_text) for row in result.collect()] == [
        (b"x\xa9!", "x!"),
        (b"y\xa8?", "y?"),
    ]
    assert_clashing_columns_survive(result)


def test_empty_input_returns_no_rows(spark):
    assert assert_matches_brute_force(spark, [], 200) == {}


def test_query_matches_brute_force(spark, small_tables):
    docs = read(spark, small_tables, "documents").orderBy("doc_id").collect()
    expected = [
        (
            doc.doc_id,
            n_bytes := len(doc.text.encode()),
            n_bytes - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (n_spans, kept_bytes) in zip(
            docs, brute_force([doc.text for doc in docs], 200)
        )
    ]
    assert (
        sorted(map(tuple, queries.repeated_bytes(spark, small_tables).collect()))
        == expected
    )
