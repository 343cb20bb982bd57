"""Test source divergence reports against a brute-force computation over every term and source pair."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from effectframe.llm.count_trees import CountForest
from effectframe.llm.divergence import (
    TermCounts,
    count_terms,
    distinctive_terms,
    source_divergences,
)
from effectframe.operators.snapshot import create_snapshot
from tests.llm.corpus import random_text, table, with_clashing_columns

SCHEMA = "text string, lang string, source string"


def smoothed_shares(counts, terms):
    total = sum(counts[term] + 2 for term in terms)
    return {term: 1 + 10**9 * (counts[term] + 2) // total for term in terms}


def divergence_term(p, q):
    return (p - q) ** 2 // (p + q)


def rank_items(group_key, scores):
    ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))
    return [
        (*group_key, item, scores[item], rank)
        for rank, item in enumerate(ranked, start=1)
    ]


def brute_force(rows, min_documents):
    """Return the expected rows of the source divergence and distinctive term reports."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    pairs, top_terms = [], []
    for lang, sources in counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        q = smoothed_shares(sum(sources.values(), Counter()), vocab)
        by_source = {
            source: smoothed_shares(source_counts, vocab)
            for source, source_counts in sources.items()
        }
        for source, p in by_source.items():
            others = sources.keys() - {source}
            scores = {
                other: sum(
                    divergence_term(p[term], by_source[other][term]) for term in vocab
                )
                for other in others
            }
            pairs += rank_items((lang, source), scores)
            scores = {
                term: divergence_term(p[term], q[term])
                for term in vocab
                if sources[source][term] and p[term] > q[term]
            }
            top_terms += rank_items((lang, source), scores)[:10]
    return sorted(pairs), sorted(top_terms)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2)), max_size=70))
def test_tree_pair_cost_equals_sum_of_leaf_costs(count_pairs):
    forest = CountForest.of(np.array(count_pairs, np.int64).reshape(-1, 2).T)
    cost = forest.price(
        0, 1, lambda left, right: 10 * forest.counts[left] + forest.counts[right] + 1
    )
    assert cost == sum(10 * left + right + 1 for left, right in count_pairs)


def test_identical_subtrees_are_deduplicated_and_pairs_evaluated_once():
    forest = CountForest.of(np.array([[1, 0] * 512, [1, 0] * 512, [0] * 1024]))
    evaluated_pairs = []
    assert (
        forest.roots[0] == forest.roots[1]
        and [len(level) for level in forest.children] == [2] * 10
    )

    def compute_leaf_costs(left, right):
        evaluated_pairs.extend(zip(forest.counts[left], forest.counts[right]))
        return np.ones(len(left), np.int64)

    assert forest.price(0, 2, compute_leaf_costs) == 1024 and evaluated_pairs == [
        (0, 0),
        (1, 0),
    ]


def test_reports_are_independent_of_segment_and_panel_size(either_spark):
    rng = random.Random(0)
    words = random_text(0, 90).split()
    rows = [
        (
            " ".join(rng.choices(words, range(1, 91), k=n % 30)),
            "xy"[n % 2],
            "hot" if n % 3 else f"site {n % 7}",
        )
        for n in range(400)
    ]
    term_counts, (pairs, top_terms) = count_terms(
        table(either_spark, rows, SCHEMA)
    ), brute_force(rows, 10)
    assert sorted(source_divergences(term_counts).collect()) == pairs
    assert (
        sorted(
            source_divergences(term_counts, segment_terms=12, panel_sources=3).collect()
        )
        == pairs
    )
    assert sorted(distinctive_terms(term_counts).collect()) == top_terms


def test_edge_cases_match_brute_force(spark):
    rows = [("Éa éa ÉA 😀 \uffff a1b_c", None, None)] * 2 + [
        ("b " * 2_500_000 + "c", "", "long"),
        (None, None, "silent"),
    ]
    rows += [
        ("", None, "😀"),
        ("", None, "\uffff"),
        ("once", "rare", "a"),
        ("123", "rare", "b"),
        ("x x", "alone", "a"),
    ]
    term_counts = count_terms(
        with_clashing_columns(table(spark, rows, SCHEMA), "term", "n"), min_documents=2
    )
    reports = tuple(
        sorted(report(term_counts).collect())
        for report in (source_divergences, distinctive_terms)
    )
    assert reports == brute_force(rows, 2) and ("rare", "a", "b", 0, 1) in reports[0]


def test_counts_in_the_trillions_stay_exact(spark):
    counts = {"a": {"x": 7 * 10**12 + 1, "y": 10**12}, "b": {"x": 3, "y": 5 * 10**12}}
    lang_counts = Counter(counts["a"]) + Counter(counts["b"])
    rows = [
        ("l", source, t.encode(), n, lang_counts[t], "xy".index(t))
        for source in counts
        for t, n in counts[source].items()
    ]
    groups = [
        ("l", source, sum(source_counts.values()), 2, lang_counts.total())
        for source, source_counts in counts.items()
    ]
    term_counts = TermCounts(
        table(
            spark,
            rows,
            "lang string, source string, term binary, n long, lang_n long, term_id long",
        ),
        create_snapshot(
            table(
                spark,
                groups,
                "lang string, source string, total long, n_terms long, lang_total long",
            )
        ),
    )
    a, b, q = (
        smoothed_shares(freqs, "xy") for freqs in (*counts.values(), lang_counts)
    )
    assert {row.divergence for row in source_divergences(term_counts).collect()} == {
        sum(divergence_term(a[t], b[t]) for t in "xy")
    }
    top_terms = {
        row.term: row.divergence for row in distinctive_terms(term_counts).collect()
    }
    assert top_terms == {
        "x": divergence_term(a["x"], q["x"]),
        "y": divergence_term(b["y"], q["y"]),
    }


def test_empty_input_returns_empty_reports(spark):
    term_counts = count_terms(table(spark, [], SCHEMA))
    assert (
        source_divergences(term_counts).collect()
        == distinctive_terms(term_counts).collect()
        == []
    )
