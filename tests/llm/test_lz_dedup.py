"""Test relative Lempel-Ziv deduplication against a brute-force sliding window search."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from effectframe.llm import queries
from effectframe.llm.lz_dedup import (
    PassageIndex,
    duplicate_spans,
    factorise,
    remove_repeated_passages,
)
from effectframe.llm.support.arrays import spans_to_mask
from effectframe.llm.support.texts import TextBuffer, split_words
from effectframe.llm.tables import read
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)

BLOCKS = st.lists(
    st.tuples(st.integers(0, 4), st.text("ab", min_size=1, max_size=14)),
    min_size=1,
    max_size=7,
)


def brute_force(rows, window_size):
    """Return a list of ``(word, is_removed)`` pairs for each row."""
    rows = [
        (math.inf if doc_id is None else doc_id, tuple((text or "").encode().split()))
        for doc_id, text in rows
    ]
    first_seen = {}
    for doc_id, words in sorted(rows):
        for start in range(len(words) - window_size + 1):
            first_seen.setdefault(words[start : start + window_size], doc_id)
    results = []
    for doc_id, words in rows:
        starts = [
            start
            for start in range(len(words) - window_size + 1)
            if first_seen[words[start : start + window_size]] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        results.append(
            [(word, position in removed) for position, word in enumerate(words)]
        )
    return results


def assert_matches_brute_force(spark, rows, window_size, **options):
    actual = remove_repeated_passages(
        documents(spark, rows), window_size, **options
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row, words in zip(
        actual, brute_force([(row.doc_id, row.text) for row in actual], window_size)
    ):
        kept_words = [word for word, is_removed in words if not is_removed]
        assert (row.n_words, row.n_words - row.n_removed) == (
            len(words),
            len(kept_words),
        )
        assert row.kept_text.encode().split() == kept_words
    return {row.doc_id: row for row in actual}


def as_block(rows):
    tokens = split_words(
        TextBuffer.of(pa.array([" ".join(letters) for _, letters in rows]))
    )
    return tokens, np.array([doc_id for doc_id, _ in rows])


@settings(max_examples=300, deadline=None)
@given(BLOCKS)
def test_each_factor_is_longest_match_in_earlier_document(rows):
    expected = []
    for doc_id, suffix in rows:
        earlier_text = "|".join(
            letters for other_id, letters in rows if other_id < doc_id
        )
        while suffix:
            expected.append(
                max(n for n in range(len(suffix) + 1) if suffix[:n] in earlier_text)
            )
            suffix = suffix[max(expected[-1], 1) :]
    tokens, doc_ids = as_block(rows)
    assert (
        factorise(PassageIndex(tokens, doc_ids), tokens.bounds[:-1])[1].tolist()
        == expected
    )


@settings(max_examples=500, deadline=None)
@given(BLOCKS, st.integers(1, 6))
def test_factor_boundary_check_finds_all_duplicate_windows(rows, window_size):
    tokens, doc_ids = as_block(rows)
    expected = brute_force(
        [(doc_id, " ".join(letters)) for doc_id, letters in rows], window_size
    )
    removed = spans_to_mask(
        *duplicate_spans(tokens, doc_ids, window_size), len(tokens.codes)
    )
    assert removed.tolist() == [
        is_removed for words in expected for _, is_removed in words
    ]


@pytest.mark.parametrize("block_passages", [4096, 3])
def test_edge_case_rows_match_brute_force_for_any_block_size(spark, block_passages):
    base = random_text(1, 150)
    passage = random_text(2, 25)
    rows = [(n, replace_random_words(base, n, 3)) for n in range(12)]
    rows += [
        (100 + n, f"{random_text(100 + n, 20)} {passage} {random_text(200 + n, n)}")
        for n in range(12)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, " \n "),
        (203, "la " * 300),
        (204, "la " * 20),
        (205, "la " * 19),
    ]
    rows += [
        (206, f"{random_text(3, 30)} " * 2),
        (207, random_text(4, 30)),
        (207, random_text(4, 30)),
        (207, random_text(5, 30)),
    ]
    rows += [
        (None, random_text(6, 30)),
        (None, random_text(5, 30)),
        (-1, passage.replace(" ", "\t\r\n")),
        (208, passage.upper()),
    ]
    actual = assert_matches_brute_force(spark, rows, 20, block_passages=block_passages)
    assert [
        actual[doc_id].n_removed for doc_id in (-1, 100, 203, 204, 205, 206, 207, 208)
    ] == [0, 25, 0, 20, 0, 0, 0, 0]


def test_removes_passage_spanning_chunk_boundary(spark):
    long_text = random_text(7, 190_000)
    boundary_text = long_text.encode()[(1 << 20) - 300 : (1 << 20) + 300].decode(
        errors="ignore"
    )
    assert (
        assert_matches_brute_force(
            spark, [(1, boundary_text), (2, long_text), (3, "x" * 3_000_000)], 50
        )[2].n_removed
        > 50
    )


def test_preserves_whitespace_and_passthrough_columns(either_spark):
    docs = with_clashing_columns(
        documents(either_spark, [(1, "a b c"), (2, "x\ty a b  c\nz")]), "n_words"
    )
    result = remove_repeated_passages(docs, 3).orderBy("doc_id")
    assert [row.kept_text for row in result.collect()] == ["a b c", "x\ty \nz"]
    assert_clashing_columns_survive(result)


def test_empty_input_returns_no_rows(spark):
    assert assert_matches_brute_force(spark, [], 50) == {}


def test_query_matches_brute_force(spark, small_tables):
    docs = (
        read(spark, small_tables, "documents")
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )
    expected = []
    for doc, words in zip(docs, brute_force(docs, 50)):
        kept_words = [word for word, is_removed in words if not is_removed]
        expected.append(
            (
                doc.doc_id,
                len(words),
                len(words) - len(kept_words),
                hashlib.sha256(b" ".join(kept_words)).hexdigest(),
            )
        )
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, small_tables).collect()))
        == expected
    )
