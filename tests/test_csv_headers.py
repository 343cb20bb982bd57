"""Test header-based CSV loading against Python's CSV reader. All test data is synthetic."""

import csv
import math
import re
from itertools import groupby

import pytest

from effectframe.cli import main
from effectframe.jobs.analysis import write_report
from effectframe.plans import leaderboards, loading
from tests import brute_force, made_up
from tests.compare import assert_same_rows

FIELD = r'(?:"(?:[^"]|"")*+"|[^",]*)'

FILES = {
    "b.csv": [
        "",
        *[' Name ,"A.B",row_id,Kind', "x,1,7,NA"] * 2,
        "NA, 2e1 ,8,",
        "cut,off",
        '"x,1,2,3',
    ],
    "a.csv": [
        None,
        "kind,name,only here",
        '"two, words",,1',
        '"two, words",,1',
        "1,2,3,4",
    ],
    "no name.csv": ["title,kind", "x,y"],
    "twice.csv": ["name,NAME", "x,y"],
    "gap.csv": ["name,,kind", "x,y,z"],
    "open quote.csv": ['name,"kind', "x,y"],
    "header only.csv": ["name,unused"],
}


def parse_fields(line):
    return (
        next(csv.reader([line]))
        if re.fullmatch(f"{FIELD}(?:,{FIELD})*", line)
        else None
    )


def reference_load(lines):
    """Parse the lines in pure Python and return (id, numeric values, string values) for each record."""
    lines = sorted(
        (line["file_name"].encode(), line["line_id"], line["line_text"] or "")
        for line in lines
    )
    all_columns, records = set(), []
    for _, file_lines in groupby(
        (line for line in lines if line[2].strip(" ")), lambda line: line[0]
    ):
        header, *data_lines = (text for *_, text in file_lines)
        columns = [name.strip(" ").lower() for name in parse_fields(header) or []]
        if "name" in columns and len(set(columns) - {""}) == len(columns):
            all_columns.update(columns)
            parsed = (parse_fields(line) or [] for line in data_lines if line != header)
            records += [
                dict(zip(columns, fields))
                for fields in parsed
                if len(fields) == len(columns)
            ]
    return to_typed_records(range(1, len(records) + 1), records, all_columns)


def to_typed_records(ids, records, columns):
    """Infer column types and convert each record (a dict of raw fields) to (id, numeric values, string values)."""
    values_by_column = {
        name: [record.get(name, "NA") for record in records] for name in sorted(columns)
    }
    numeric_cols, string_cols = [], []
    for values in values_by_column.values():
        if all(
            value.strip(" ") in ("", "NA") or brute_force.is_number(value)
            for value in values
        ):
            numeric_cols.append(
                [None if math.isnan(x) else x for x in map(brute_force.number, values)]
            )
        else:
            string_cols.append([None if value == "NA" else value for value in values])
    return [
        (
            row_id,
            [column[n] for column in numeric_cols],
            [column[n] for column in string_cols],
        )
        for n, row_id in enumerate(ids)
    ]


def write_scrape_archive(tables_dir, files):
    lines = [
        {"file_name": name, "line_text": text}
        for name, texts in files.items()
        for text in texts
    ]
    lines = [line | {"line_id": line_id} for line_id, line in enumerate(lines)]
    return made_up.write_tables(tables_dir, {"scrape_lines": lines[::-1]}), lines


def test_merges_files_with_different_schemas(either_spark, tmp_path):
    scraped_lines = [line["line_text"] for line in made_up.odd_tables()["scrape_lines"]]
    tables_dir, lines = write_scrape_archive(
        tmp_path, FILES | {"週" * 200: [made_up.HEADER, *scraped_lines]}
    )
    assert sorted(
        map(tuple, loading.csv_header_load(either_spark, tables_dir).collect())
    ) == reference_load(lines)


def test_quarantines_malformed_lines_and_files_without_valid_header(store, tmp_path):
    (tmp_path / "csv").mkdir()
    for name, lines in FILES.items():
        (tmp_path / "csv" / name).write_text("\n".join(line or "" for line in lines))
    main(["load-csv", str(tmp_path / "csv"), store.root])
    assert store.read("records").columns == [
        "row_id",
        "kind",
        "name",
        "only here",
        "a.b",
        "row_id_",
        "unused",
    ]
    expected = [("a.csv", "too_many"), ("b.csv", "too_few"), ("b.csv", "quoting")]
    expected += [
        (f"{name}.csv", "no_header")
        for name in ("no name", "twice", "gap", "open quote")
    ] * 2
    assert_same_rows(store.read("quarantine").select("file_name", "reason"), expected)


def test_report_ignores_column_order_and_profiles_extra_columns(spark, store, tmp_path):
    rows = list(csv.reader(made_up.WORKED_EXAMPLE.splitlines()))
    extended_rows = [
        [*row[::-1], str(n) if n else "Price.usd", "Studio" if n else "value"]
        for n, row in enumerate(rows)
    ]
    tables_dir, _ = write_scrape_archive(
        tmp_path,
        {"chart.csv": [",".join(map(made_up.csv_field, row)) for row in extended_rows]},
    )
    table_stats = {
        row.table_name: row
        for row in leaderboards.csv_report_run(spark, tables_dir).collect()
    }

    dtypes = "string string string string string double double double double double double double string double".split()
    parsers = {
        "string": lambda text: None if text == "NA" else text,
        "double": brute_force.number,
    }
    typed_rows = [
        (n, *(parsers[dtype](text) for dtype, text in zip(dtypes, row)))
        for n, row in enumerate(rows[1:], start=1)
    ]
    schema = ", ".join(
        [
            "row_id bigint",
            *(f"{name.lower()} {dtype}" for name, dtype in zip(rows[0], dtypes)),
        ]
    )
    baseline_counts = dict(
        write_report(made_up.frame(spark, typed_rows, schema), store).collect()
    )

    extended_counts = {
        "table_summary": 17,
        "missing_by_column": 17,
        "missing_map": 17,
        "correlation_matrix": 144,
    }
    assert {
        name: row.n_rows for name, row in table_stats.items()
    } == baseline_counts | extended_counts
    leaderboard = store.read("model_leaderboard").collect()
    best_model = store.read("best_model").first()
    assert table_stats["model_leaderboard"].total == pytest.approx(
        sum(row.rmse for row in leaderboard)
    )
    expected_totals = {"head_rows": 21, "tier_frequency": 16, "top_n_with_ties": 14.77}
    assert {name: table_stats[name].total for name in expected_totals} == pytest.approx(
        expected_totals
    )
    assert {name: row.caption for name, row in table_stats.items() if row.caption} == {
        "best_model": best_model.caption
    }
