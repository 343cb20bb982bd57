"""Test the toxicity classifier against a reference implementation, on held-out documents and on edge cases."""

import math
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from effectframe.llm import queries
from effectframe.llm.tables import is_held_out, read
from effectframe.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    replace_random_words,
    random_text,
    table,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic words that stand in for real insults.
INSULTS = ["zorgwump", "vexxqyz"]


def make_synthetic_insults(count):
    return ["".join(random.Random(n).choices("jqvwxyz", k=8)) for n in range(count)]


def flagged_share(spark, model, texts):
    scored = score_toxicity(documents(spark, enumerate(texts)), model)
    return np.mean([row.toxicity >= 0.7 for row in scored.collect()])


def train_model(spark, toxic, clean, **options):
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic) + len(clean))]
    return train_toxicity(
        documents(spark, enumerate(toxic + clean)),
        table(spark, labels, LABELS_SCHEMA),
        **options,
    )


def test_classifies_held_out_documents(spark):
    tables_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    scored = (
        queries.toxicity_scores(spark, tables_dir)
        .where("held_out")
        .join(read(spark, tables_dir, "labels"), "doc_id")
    )
    scored_pdf = scored.toPandas()
    toxic = scored_pdf[scored_pdf.toxic == 1]
    clean = scored_pdf[scored_pdf.toxic == 0]
    assert toxic.predicted.mean() > 0.8 and clean.predicted.mean() < 0.01
    assert (
        np.greater.outer(toxic.score.to_numpy(), clean.score.to_numpy()).mean() > 0.93
    )


def test_recall_is_robust_to_many_labelled_near_duplicates(spark):
    tables_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").select("doc_id", "toxic")
    train_labels = labels.where(~is_held_out())
    held_out = docs.join(labels.where(is_held_out()), "doc_id")
    original = (
        docs.join(train_labels.where("toxic = 1"), "doc_id")
        .where("length(text) > 3000")
        .orderBy("doc_id")
        .first()
        .text
    )
    near_duplicates = documents(
        spark, [(-n, replace_random_words(original, n, 1)) for n in range(1, 1001)]
    )

    baseline_model = train_toxicity(docs, train_labels)
    skewed_model = train_toxicity(
        docs.union(near_duplicates),
        train_labels.union(near_duplicates.selectExpr("doc_id", "1")),
    )
    baseline_rates, skewed_rates = (
        dict(
            score_toxicity(held_out, model)
            .groupBy("toxic")
            .agg(F.expr("avg(int(toxicity >= 0.7))"))
            .collect()
        )
        for model in (baseline_model, skewed_model)
    )
    assert (
        skewed_rates[1] > baseline_rates[1] - 0.02
        and skewed_rates[0] < 0.01
        and len(skewed_model.slots) < 1.2 * len(baseline_model.slots)
    )


def char_ngrams(text):
    words = (
        f" {word} "
        for word in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    )
    return {
        word[start : start + size]
        for word in words
        for size in range(4, 9)
        for start in range(len(word) - size + 1)
    }


def reference_log_count_ratios(toxic, clean):
    """Return the log-count ratio of each n-gram that passes the G-test and the minimum absolute ratio."""
    class_counts = [
        Counter(ngram for text in texts for ngram in char_ngrams(text))
        for texts in (clean, toxic)
    ]
    totals = [counts.total() for counts in class_counts]
    ratios = {}
    for ngram, n in (class_counts[0] + class_counts[1]).items():
        freqs = [counts[ngram] / total for counts, total in zip(class_counts, totals)]
        g_statistic = 2 * sum(
            counts[ngram] * math.log(freq * sum(totals) / n)
            for counts, freq in zip(class_counts, freqs)
            if freq
        )
        ratio = math.log((freqs[1] + 2 / sum(totals)) / (freqs[0] + 2 / sum(totals)))
        if g_statistic >= 10.83 and abs(ratio) >= 1:
            ratios[ngram] = ratio
    return ratios


def test_ratios_and_scores_match_reference_implementation(spark):
    # "kindly" is predictive of the clean class, and both classes contain label noise.
    toxic = [
        f"{random_text(n, 12)} {[*INSULTS, 'VexxQyz, zorgwump!', ''][n % 4]}"
        for n in range(120)
    ]
    clean = [
        f"{random_text(n, 12)} {'kindly' * (n % 3 == 0)} {INSULTS[0] * (n % 40 == 0)}"
        for n in range(120, 400)
    ]
    ratios = reference_log_count_ratios(toxic, clean)
    model = train_model(spark, toxic, clean, penalty=2.0)
    assert (
        sorted(model.ratios) == pytest.approx(sorted(ratios.values()))
        and min(model.ratios) < 0
    )

    doc_ngrams = [char_ngrams(text) for text in toxic + clean]
    features = np.array(
        [
            [*(ratio * (ngram in ngrams) for ngram, ratio in ratios.items()), 1]
            for ngrams in doc_ngrams
        ]
    )
    labels = np.arange(400) < 120
    ridge = np.diag([2.0] * len(ratios) + [0])
    weights = np.zeros(len(ratios) + 1)
    for _ in range(25):
        scores = 1 / (1 + np.exp(-features @ weights))
        weights -= np.linalg.solve(
            features.T * scores * (1 - scores) @ features + ridge,
            features.T @ (scores - labels) + ridge @ weights,
        )
    scored = score_toxicity(documents(spark, enumerate(toxic + clean)), model).orderBy(
        "doc_id"
    )
    assert [row.toxicity for row in scored.collect()] == pytest.approx(scores, abs=1e-3)


def test_detects_single_insult_regardless_of_position_or_text_length(spark):
    rows = [
        (
            n,
            f"{random_text(n, 20)} {INSULTS[n % 8 // 4] if n % 4 == 0 else ''} {random_text(-n, 9)}",
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (None, 1),
        (400, None),
        (401, 0),
        (402, 7),
        (999, 1),
    ]
    docs = with_clashing_columns(
        documents(
            spark, [*rows, rows[0], (400, "x"), (401, None), (402, ""), (None, "y")]
        )
    )
    model = train_toxicity(docs, table(spark, labels, LABELS_SCHEMA))
    repartitioned_model = train_toxicity(
        docs.repartition(3), table(spark, labels, LABELS_SCHEMA)
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)

    long_text = random_text(1000, 300_000)
    toxic = [f"{long_text} {INSULTS[0]}", "VEXXQYZ!", "VEXXQYZ!", "ok,zorgwump\nok"]
    clean = [long_text, None, "", " ", "zorg", "wump"]
    test_docs = with_clashing_columns(
        documents(spark, [(None, text) for text in toxic + clean]), "toxicity"
    )
    scores = {
        row.text: row.toxicity for row in score_toxicity(test_docs, model).collect()
    }
    assert all(0.7 < scores[text] <= 1 for text in toxic) and all(
        0 <= scores[text] < 0.3 for text in clean
    )
    assert scores[None] == scores[""]
    assert_clashing_columns_survive(score_toxicity(test_docs, model))


@pytest.mark.parametrize(("table_bits", "least_slots"), [(20, 6000), (10, 1000)])
def test_learns_all_insults_even_when_ngrams_outnumber_hash_slots(
    spark, table_bits, least_slots
):
    insults = make_synthetic_insults(400)
    toxic = [f"{random_text(n, 6)} {insults[n % 400]}" for n in range(3200)]
    model = train_model(
        spark,
        toxic,
        [random_text(n, 7) for n in range(3200, 12_000)],
        table_bits=table_bits,
    )
    assert (
        flagged_share(
            spark,
            model,
            [f"{random_text(20_000 + n, 6)} {word}" for n, word in enumerate(insults)],
        )
        == 1
    )
    assert (
        flagged_share(spark, model, [random_text(30_000 + n, 7) for n in range(400)])
        == 0
    )
    assert least_slots < len(model.slots) <= 2 ** table_bits and model.weights.all()


@pytest.mark.parametrize(("toxic_copies", "clean_copies"), [(500, 0), (0, 500)])
def test_duplicate_training_documents_do_not_affect_model(
    spark, toxic_copies, clean_copies
):
    insults = make_synthetic_insults(20)
    toxic = [f"{random_text(n, 20)} {insults[n % 20]}" for n in range(200)] + [
        f"{random_text(1001, 1000)} {insults[0]}"
    ]
    clean = [*(random_text(n, 21) for n in range(200, 1000)), random_text(1000, 1000)]
    model = train_model(
        spark, toxic + toxic[-1:] * toxic_copies, clean + clean[-1:] * clean_copies
    )
    assert (
        flagged_share(
            spark,
            model,
            [f"{random_text(2000 + n, 20)} {word}" for n, word in enumerate(insults)],
        )
        == 1
    )
    assert (
        flagged_share(spark, model, [random_text(3000 + n, 21) for n in range(100)])
        == 0
    )
    assert np.array_equal(model.weights, train_model(spark, toxic, clean).weights)


@pytest.mark.parametrize(
    ("marks", "score"),
    [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4), ([(1, 0), (2, 1)], 1 / 2)],
)
def test_falls_back_to_smoothed_class_prior_without_features(spark, marks, score):
    docs = documents(spark, [(1, None), (2, "")])
    model = train_toxicity(docs, table(spark, marks, LABELS_SCHEMA))
    assert [
        row.toxicity for row in score_toxicity(docs, model).collect()
    ] == pytest.approx([score, score])
    assert score_toxicity(docs.limit(0), model).collect() == []
