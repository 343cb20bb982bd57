"""Test common line removal against a brute-force reference implementation."""

import random
from collections import Counter

import pytest

from effectframe.llm.line_dedup import remove_common_lines
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    assert_no_python_udfs,
    documents,
    random_text,
    with_clashing_columns,
)


def brute_force(rows, min_documents, min_chars):
    def normalise(line):
        return line.encode().strip().lower().decode()

    doc_freq = Counter(
        key
        for _, text in set(rows)
        for key in set(map(normalise, (text or "").split("\n")))
    )
    common = {
        key
        for key, n in doc_freq.items()
        if n >= min_documents and len(key) >= min_chars
    }
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped = tuple(
            position for position, line in enumerate(lines) if normalise(line) in common
        )
        results[
            doc_id,
            len(lines),
            dropped,
            "\n".join(line for line in lines if normalise(line) not in common),
        ] += 1
    return results


def collect_results(df):
    return Counter(
        (row.doc_id, row.n_lines, tuple(row.dropped_lines), row.kept_text)
        for row in df.collect()
    )


@pytest.mark.parametrize(("min_documents", "min_chars"), [(10, 1), (4, 0), (1, 3)])
def test_random_lines_with_shared_footer_match_brute_force(
    either_spark, min_documents, min_chars
):
    rng = random.Random(min_documents)
    pool = [
        "",
        " ",
        "Home",
        "\thOME \r",
        "É",
        "é",
        " é",
        "😀😀",
        *(random_text(n, 3) for n in range(60)),
    ]
    rows = [(n, "\n".join([*rng.choices(pool, k=n % 9), "Footer"])) for n in range(150)]
    cleaned = remove_common_lines(
        documents(either_spark, rows), min_documents, min_chars
    )
    assert collect_results(cleaned) == brute_force(rows, min_documents, min_chars)
    assert_no_python_udfs(cleaned)


def test_threshold_uses_document_frequency_not_occurrence_count(spark):
    rows = [
        (1, "twice\nTwice\ntwice\nthrice"),
        (2, "twice\n\vTHRICE\f\n"),
        (3, "thrice"),
    ]
    text_by_id = {
        row.doc_id: row.kept_text
        for row in remove_common_lines(documents(spark, rows), 3).collect()
    }
    assert text_by_id == {1: "twice\nTwice\ntwice", 2: "twice\n", 3: ""}


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}\nmenu" for n in range(150_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, long_text),
        (None, "menu\na"),
        (None, "b\nmenu"),
        (6, "x" * 2_000_000),
    ]
    rows += [(5, "only in copies of one row")] * 3
    cleaned = remove_common_lines(
        with_clashing_columns(documents(spark, rows), "n_lines", "lines", "dropped"), 3
    )
    assert collect_results(cleaned) == brute_force(rows, 3, 1)
    assert_clashing_columns_survive(cleaned)


def test_empty_input_returns_no_rows(spark):
    assert remove_common_lines(documents(spark, [])).collect() == []
