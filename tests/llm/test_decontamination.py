"""Test benchmark decontamination against brute-force n-gram matching."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from effectframe.llm import queries
from effectframe.llm.decontamination import (
    ItemAutomaton,
    SuffixAutomaton,
    decontaminate,
)
from effectframe.llm.tables import read
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    random_text,
    table,
    with_clashing_columns,
)

NO_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(texts, items, min_words=10, min_coverage=1.0):
    """Return the word count, matched word count and matching item IDs for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        size = min(min_words, math.ceil(min_coverage * len(words)))
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index[words[start : start + size]].add(item_id)
    results, sizes = [], set(map(len, ngram_index))
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (
                len(words),
                len(matched_positions),
                sorted(str(item) for item in matched_ids - {None}),
            )
        )
    return results


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abc", max_size=10), max_size=5), st.text("abcd", max_size=25))
def test_stream_yields_longest_match_at_each_position(items, text):
    automaton = SuffixAutomaton()
    for item in items:
        automaton.add(item.encode())
    joined = "|".join(items)
    expected = [
        max(n for n in range(end + 1) if text[end - n : end] in joined)
        for end in range(1, len(text) + 1)
    ]
    assert [
        match_length for _, match_length in automaton.stream(text.encode())
    ] == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", max_size=9).map(" ".join), max_size=6),
    st.lists(st.text("aBcd", max_size=20).map(", ".join), max_size=4),
    st.integers(1, 5),
    st.sampled_from([0.5, 1.0]),
)
def test_scan_finds_all_matching_ngrams_and_item_ids(
    items, texts, min_words, min_coverage
):
    items = [(str(i), text) for i, text in enumerate(items)]
    automaton = ItemAutomaton(items, min_words, min_coverage)
    actual = automaton.scan(
        pa.array(texts, pa.binary()), pa.nulls(len(texts), NO_SPANS)
    )
    expected = brute_force(texts, items, min_words, min_coverage)
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"]) for row in actual.to_pylist()
    ] == expected


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 200])
def test_edge_cases_match_brute_force_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    first = random_text(1, 30)
    second = random_text(2, 14)
    items = [
        (2, first),
        (10, second),
        (10, second),
        (3, f"{random_text(3, 5)} {second}"),
        (4, "Two Words"),
        (5, None),
    ]
    items += [(6, "?!"), (None, random_text(4, 12))]
    rows = [
        (1, f"{random_text(9, 20)} {first}. {second}"),
        (2, " ".join(first.split()[:9])),
        (3, "two, WORDS; and more"),
    ]
    rows += [
        (4, None),
        (5, ""),
        (6, second),
        (6, second),
        (None, random_text(4, 12)),
        (7, f"{random_text(8, 300_000)} {first}"),
    ]
    benchmark = table(spark, items, "item_id long, text string")
    docs = with_clashing_columns(documents(spark, rows), "n_hit", "item_ids")
    result = decontaminate(docs, benchmark, automaton_bytes=automaton_bytes)
    actual = result.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert [(row.n_words, row.n_hit, row.item_ids) for row in actual] == brute_force(
        [row.text for row in actual], items
    )
    assert all(
        len(words_of(row.kept_text)) == row.n_words - row.n_hit for row in actual
    )
    assert [row.kept_text for row in actual if row.doc_id == 3] == ["; and more"]
    assert_clashing_columns_survive(result)


def test_empty_inputs_return_no_rows_or_no_matches(spark):
    benchmark = table(spark, [], "item_id long, text string")
    assert decontaminate(documents(spark, []), benchmark).count() == 0
    row = decontaminate(documents(spark, [(1, "a b")]), benchmark).first()
    assert (row.n_words, row.contaminated) == (2, False)


def test_query_matches_brute_force(spark, medium_tables):
    docs = read(spark, medium_tables, "documents").orderBy("doc_id").collect()
    matches = brute_force(
        [doc.text for doc in docs], read(spark, medium_tables, "benchmark").collect()
    )
    expected = [
        (
            doc.doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc, (n_words, n_hit, item_ids) in zip(docs, matches)
    ]
    assert any(row[-1] for row in expected)
    assert (
        sorted(map(tuple, queries.benchmark_overlap(spark, medium_tables).collect()))
        == expected
    )
