"""Test language identification against brute-force segmentation and on held-out documents."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from effectframe.llm import queries
from effectframe.llm.language import (
    Lattice,
    Vocabulary,
    identify_languages,
    train_languages,
)
from effectframe.llm.tables import read
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    table,
    with_clashing_columns,
)

PIECES = [b" a", b"ab", b"aba", b" ab", b"bb", b"babb", b"aaaa"]
PIECE_IDS = {
    piece: n
    for n, piece in enumerate(
        sorted([*PIECES, *(bytes([byte]) for byte in range(256))])
    )
}
VOCABULARY = Vocabulary.of(PIECES)


def segmentations(text):
    if not text:
        return [[]]
    prefixes = [
        text[:size] for size in range(1, len(text) + 1) if text[:size] in PIECE_IDS
    ]
    return [
        [PIECE_IDS[prefix], *rest]
        for prefix in prefixes
        for rest in segmentations(text[len(prefix) :])
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("abé", min_size=1, max_size=9).map(str.encode), min_size=1, max_size=5
    ),
    st.integers(1, 20),
)
def test_lattice_sums_over_all_segmentations_for_any_chunk_size(words, chunk_bytes):
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECE_IDS)), size=2).T
    likelihoods, counts = [], np.zeros(len(PIECE_IDS))
    for n, word in enumerate(words, start=1):
        paths = segmentations(b" " + word)
        likelihoods.append(sum(probs[path].prod(axis=0) for path in paths))
        for path in paths:
            np.add.at(counts, path, n * probs[path, 0].prod() / likelihoods[-1][0])
    lattice = Lattice(pa.array(words), VOCABULARY, chunk_bytes)
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(
        np.log(probs[:, 0]), np.arange(1, len(words) + 1)
    ) == pytest.approx(counts)


def test_long_word_likelihood_matches_single_forward_pass():
    word = "".join(random.Random(0).choices("ab", k=3000)).encode()
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(len(PIECE_IDS))))
    padded, forward = b" " + word, [0.0]
    for end in range(1, len(padded) + 1):
        starts = (
            start
            for start in range(max(end - 4, 0), end)
            if padded[start:end] in PIECE_IDS
        )
        forward.append(
            np.logaddexp.reduce(
                [forward[pos] + log_probs[PIECE_IDS[padded[pos:end]]] for pos in starts]
            )
        )
    assert Lattice(pa.array([word]), VOCABULARY).log_likelihoods(
        log_probs
    ) == pytest.approx(forward[-1:], rel=1e-12)


def word_segmentations(text):
    return [
        segmentations(b" " + word.encode())
        for word in re.findall(r"[^\W\d_]+", text.lower())
    ]


def reference_piece_probabilities(texts):
    probs = np.full(len(PIECE_IDS), 1 / len(PIECE_IDS))
    for _ in range(3):
        counts = np.full(len(PIECE_IDS), 0.01)
        for paths in word_segmentations(" ".join(texts)):
            for path in paths:
                np.add.at(
                    counts,
                    path,
                    probs[path].prod() / sum(probs[other].prod() for other in paths),
                )
        probs = counts / counts.sum()
    return probs


def test_training_and_prediction_match_brute_force(spark):
    # Two synthetic languages.
    corpus = {
        "x": ["Abab abba, aaaab", "ab aba", "ab aba"],
        "y": ["babb bb-abb é", "BBB aab 12 babba"],
    }
    examples = [(text, lang) for lang, texts in corpus.items() for text in texts]
    model = train_languages(
        table(spark, examples, "text string, lang string"), VOCABULARY
    )
    probs = np.column_stack(
        [reference_piece_probabilities(texts) for texts in corpus.values()]
    )
    assert np.exp(model.log_pieces) == pytest.approx(probs)

    for row in identify_languages(
        documents(spark, enumerate(["abb", "a", "b ab", "Aab bab", "éa"])), model
    ).collect():
        word_likelihoods = [
            sum(probs[path].prod(axis=0) for path in paths)
            for paths in word_segmentations(row.text)
        ]
        joint = np.prod([[3 / 5, 2 / 5], *word_likelihoods], axis=0)
        assert (row.lang_pred, row.lang_score) == (
            "xy"[joint.argmax()],
            pytest.approx(joint.max() / joint.sum()),
        )


def test_accuracy_on_held_out_documents(spark, medium_tables):
    docs = read(spark, medium_tables, "documents")
    predicted = queries.predicted_languages(spark, medium_tables).join(docs, "doc_id")
    rows = predicted.where("held_out").toPandas()
    assert (rows.lang_pred == rows.lang).mean() > 0.97 and rows.score.between(
        0, 1
    ).all()


def test_handles_edge_case_rows(spark):
    # Two synthetic languages.
    examples = [("abba baba ab", "ab")] * 2 + [
        ("жук ёж", "zh"),
        (None, "none"),
        ("123", "digits"),
        ("xyz", None),
    ]
    model = train_languages(
        with_clashing_columns(table(spark, examples, "text string, lang string")),
        VOCABULARY,
    )
    assert model.languages == ["ab", "zh"]

    expected = {
        "BABA!": "ab",
        "Ёж": "zh",
        None: "und",
        "": "und",
        "12 — 3 €": "und",
        "ab" * 500_000: "ab",
    }
    expected["ab " * 2000 + "жук " * 300_000] = "zh"
    docs = with_clashing_columns(
        documents(spark, [(None, text) for text in expected] * 2), "lang_pred"
    )
    rows = identify_languages(docs, model).collect()
    assert len(rows) == 2 * len(expected) and all(
        row.lang_pred == expected[row.text] for row in rows
    )
    assert all(
        row.lang_score == 0 if row.lang_pred == "und" else 0.5 < row.lang_score <= 1
        for row in rows
    )
    assert_clashing_columns_survive(identify_languages(docs, model))


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([], ("und", 0)), ([("ab", "y"), ("ab", "x")], ("x", 0.5))],
)
def test_empty_training_set_predicts_undetermined_and_ties_break_alphabetically(
    spark, examples, expected
):
    model = train_languages(
        table(spark, examples, "text string, lang string"), VOCABULARY
    )
    row = identify_languages(documents(spark, [(1, "ab")]), model).first()
    assert (row.lang_pred, row.lang_score) == expected
    assert identify_languages(documents(spark, []), model).collect() == []
