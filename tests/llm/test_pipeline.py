"""Test each stage of the corpus pipeline on a synthetic corpus with injected test cases."""

from collections import Counter

import pytest

import corpus_pipeline
from effectframe.sources.tables import table_path
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    replace_random_words,
    random_text,
    table,
    with_clashing_columns,
)


def write_corpus(spark, data_dir, documents, labels, benchmark_items):
    docs = table(spark, documents, "doc_id long, text string, source string")
    tables = {
        "documents": with_clashing_columns(
            docs, "toxicity", "class_id", "contaminated", "size"
        ),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
    return spark.read.parquet(table_path(data_dir, "documents"))


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    # "zorgwump" is a placeholder for a toxic word.
    rows = [
        (
            n,
            random_text(n, 60) + " zorgwump" * (n % 5 == 0),
            "hot" if n % 2 else f"small {n % 3}",
        )
        for n in range(200)
    ]
    rows += [
        (200, random_text(1, 60), "hot"),
        (201, replace_random_words(random_text(2, 60), 0, 1), None),
        rows[3],
    ]
    rows += [
        (202, f"{random_text(202, 40)} {random_text(900, 12)}", "hot"),
        (203, None, "hot"),
        (None, random_text(204, 60), None),
    ]
    docs = write_corpus(
        spark,
        tmp_path,
        rows,
        [(n, int(n % 5 == 0)) for n in range(150)],
        [(1, random_text(900, 25))],
    )

    columns = docs.columns
    counts = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        counts.append(Counter(row.doc_id for row in docs.collect()))

    removed = [sorted(before - after) for before, after in zip(counts, counts[1:4])]
    assert removed == [list(range(0, 200, 5)), [3, 200, 201], [202]]
    assert counts[4].keys() < counts[3].keys() and counts[4][None] == 3 == max(
        counts[4].values()
    )
    assert (
        counts[5] == counts[4]
        and docs.select("shard", "slot").distinct().count() == counts[5].total()
    )
    assert docs.select(
        "toxicity", "class_id", "contaminated", "size"
    ).distinct().collect() == [("mine",) * 4]
    assert_clashing_columns_survive(docs)


@pytest.mark.parametrize(
    ("name", "removed"),
    [
        ("toxicity", [4]),
        ("near_dedup", [2, 4, 5]),
        ("decontamination", [4]),
        ("mixing", [0, 1, 2]),
        ("sharding", []),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, removed):
    # "zorgwump" is a placeholder for a toxic word. The second long text ends with a benchmark item and this word.
    long_text = random_text(1, 60_000)
    benchmark_item = random_text(2, 12)
    texts = [
        None,
        "",
        " \n",
        long_text,
        f"{long_text} {benchmark_item} zorgwump",
        random_text(3, 30),
    ]
    edge_cases = [
        *((n, text, None) for n, text in enumerate(texts)),
        (5, texts[5], None),
        (None, random_text(4, 30), None),
    ]
    labelled = [
        (n, random_text(n, 20) + " zorgwump" * (n % 4 == 0), None)
        for n in range(100, 300)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(100, 300)]
    docs = write_corpus(
        spark,
        tmp_path,
        edge_cases + labelled,
        labels,
        [(1, benchmark_item), (None, None)],
    )

    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    retained_ids = Counter(
        row.doc_id for row in result.filter("doc_id IS NULL OR doc_id < 100").collect()
    )
    assert retained_ids == Counter(row[0] for row in edge_cases) - Counter(removed)


def test_source_with_single_long_document_meets_target(spark):
    rows = [
        (0, random_text(0, 10_000), "a"),
        *((n, random_text(n, 100), "bc"[n % 2]) for n in range(1, 101)),
    ]
    docs = table(spark, rows, "doc_id long, text string, source string").selectExpr(
        "*", "length(text) AS n_chars"
    )
    mixed = corpus_pipeline.mix(spark, docs, "")
    word_counts = Counter()
    for row in mixed.collect():
        word_counts[row.source] += len(row.text.split())
        assert row.n_chars == len(row.text) and rows[row.doc_id][1].startswith(row.text)
    assert mixed.dtypes == docs.dtypes and word_counts == {
        "a": 3333,
        "b": 6667,
        "c": 10_000,
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    docs = write_corpus(spark, tmp_path, [], [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == [*docs.columns, "region", "rack", "shard", "slot"]
        and result.isEmpty()
    )
