"""Test multiline CSV loading against Python's CSV writer. All test data is synthetic."""

import csv
import io
import random
from collections import Counter
from pathlib import Path

import pytest

from effectframe.cli import main
from effectframe.jobs.ingest import load_by_header, load_exported_csv
from effectframe.settings import SMALL_TABLE_BYTES
from effectframe.sources.csv_files import write_csv
from effectframe.sources.csv_records import scan_records
from effectframe.sources.store import TableStore, scratch_scope
from tests import made_up
from tests.compare import assert_same_rows


@pytest.fixture(
    scope="module", params=[None, "0"], ids=["small tables", "large tables"]
)
def splitting_spark(spark, request):
    """Return a session whose input splits are smaller than many of the test records."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    session.conf.set("spark.sql.files.maxPartitionNum", "16")
    if request.param:
        session.conf.set(SMALL_TABLE_BYTES, request.param)
    return session


def write_csv_dir(parent_dir, files):
    (parent_dir / "csv").mkdir()
    for name, text in files.items():
        (parent_dir / "csv" / name).write_bytes(text.encode())
    return str(parent_dir / "csv")


def as_csv(rows, line_terminator="\n"):
    lines = []
    for row in rows:
        csv.writer(buffer := io.StringIO()).writerow(row)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_terminator)
    return "".join(lines)


def make_edge_case_texts(count):
    rng = random.Random(0)
    fragments = ["a", "é", ",", '"', '""', '","', "\n", "\n\n", "\r\n", "\r", " ", "\\"]
    fragments += ["\nrow_id,name,note\n", "\n7,x,y\n"]
    return [
        "".join(
            rng.choices(fragments, k=rng.choice([0, 1, 2, 5, 9, 9, 400 * (n % 9 == 0)]))
        )
        for n in range(count)
    ]


def test_preserves_records_across_split_boundaries(splitting_spark, tmp_path):
    texts = make_edge_case_texts(360)
    rows = [(2**62 + n, texts[n], texts[-n]) for n in range(180)] + [
        (-1, "x\n" * 900, "")
    ]
    files = {
        "unix.csv": as_csv([("row_id", "name", "note"), *rows[::2]]),
        "windows.csv": "\ufeff"
        + as_csv(
            [("Note", "name", "ROW_ID"), *(row[::-1] for row in rows[1::2])], "\r\n"
        ),
    }
    store = TableStore(splitting_spark, str(tmp_path / "out"))
    assert sorted(
        load_exported_csv(write_csv_dir(tmp_path, files), store).collect()
    ) == sorted(rows)
    assert store.read("quarantine").isEmpty()


def test_assigns_row_ids_in_file_order(splitting_spark, tmp_path):
    rows = [(f"title {n}", text) for n, text in enumerate(make_edge_case_texts(120))]
    header = ("name", "two\nlines")
    files = {
        "b.csv": as_csv([header, *rows[50:]]),
        "a.csv": as_csv([header, *rows[:50]]),
    }
    store = TableStore(splitting_spark, str(tmp_path / "out"))
    loaded = load_by_header(write_csv_dir(tmp_path, files), store, multiline=True)
    assert loaded.columns == ["row_id", "name", "two\nlines"]
    assert sorted(loaded.collect()) == [
        (n, *row) for n, row in enumerate(rows, start=1)
    ]


def test_quarantines_only_malformed_records_and_overwrites_on_rerun(store, tmp_path):
    malformed = {
        '2,5" disk,1': "quoting",
        '4,"one\nmore",1,2': "too_many",
        '"cut\noff"': "too_few",
        "5.0,x,text": "bad_id",
        "NA,x,1": "bad_id",
        "99999999999999999999,x,1": "bad_id",
        '6,"never closed\n7,"x",1': "quoting",
    }
    header = "row_id,name,size"
    unterminated = '9,"open to\nthe end'
    lines = [
        "",
        header,
        '1,"a\n\nb",NA',
        *malformed,
        header,
        "  ",
        '8,"c\nd", 2e1 ',
        "8,,",
        unterminated,
    ]
    csv_dir = write_csv_dir(
        tmp_path,
        {"a.csv": "\n".join(lines), "keyless.csv": 'name\n"x\ny"\n', "empty.csv": ""},
    )
    for _ in range(2):
        main(["import-csv", csv_dir, store.root])
    assert_same_rows(
        store.read("records"), [(1, "a\n\nb", None), (8, "c\nd", 20.0), (8, "", None)]
    )
    expected = [
        ("a.csv", *error) for error in [*malformed.items(), (unterminated, "quoting")]
    ]
    expected += [("keyless.csv", text, "no_header") for text in ("name", '"x\ny"')]
    assert_same_rows(
        store.read("quarantine").select("file_name", "line_text", "reason"), expected
    )


def test_oversized_record_is_not_reassembled(spark, tmp_path):
    csv_dir = write_csv_dir(
        tmp_path, {"a.csv": '"short\none"\n"open\n' + "more\n" * 50}
    )
    actual = Counter(
        scan_records(spark, csv_dir, max_record_bytes=100)
        .select("line_text", "is_whole")
        .collect()
    )
    assert actual == {
        ('"short\none"', True): 1,
        ('"open', False): 1,
        ("more", False): 50,
    }


def test_records_are_reassembled_within_read_tasks(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    row_counts = []
    original_write = TableStore.write
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")

    def counting_write(store, name, df):
        stored = original_write(store, name, df)
        row_counts.append(stored.count())
        return stored

    monkeypatch.setattr(TableStore, "write", counting_write)
    records = [f'{n},"title {n}\n\nstudio"' for n in range(3000)]
    actual = scan_records(
        session, write_csv_dir(tmp_path, {"a.csv": "\n".join(records)})
    ).collect()
    assert sorted(row.line_text for row in actual) == sorted(records)
    # Only a record that crosses a split boundary may also have its three lines written as separate rows.
    n_boundaries = len({row.byte_offset for row in actual}) - 1
    assert n_boundaries > 1 and sum(row_counts) <= len(records) + 3 * n_boundaries


@pytest.mark.parametrize("batch_lines", [1, 7])
def test_preserves_records_across_arrow_batch_boundaries(spark, tmp_path, batch_lines):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_lines)
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    session.conf.set("spark.sql.files.maxPartitionNum", "3")
    files = {
        "awkward.csv": [
            as_csv([(n, text)], "").encode()
            for n, text in enumerate(make_edge_case_texts(90))
        ],
        "only swaps.csv": [b'%d,"ends with a line feed\n",x' % n for n in range(60)],
        "no quotes.csv": [b"%d,plain" % n for n in range(120)],
        # Deliberately invalid UTF-8.
        "latin.csv": [b'%d,"caf\xe9\n\xff"' % n for n in range(60)],
    }
    for name, records in files.items():
        (tmp_path / name).write_bytes(b"\n".join(records))
    scanned = scan_records(session, str(tmp_path)).orderBy(
        "file_key", "byte_offset", "line_no"
    )
    actual = [row[0] for row in scanned.selectExpr("binary(line_text)").collect()]
    assert actual == [record for name in sorted(files) for record in files[name]]


def test_export_round_trips_with_inferred_schema(spark, store, tmp_path):
    rows = [
        (n, text, n / 7) for n, text in enumerate([None, *make_edge_case_texts(60)])
    ]
    write_csv(
        made_up.frame(spark, rows, "row_id long, name string, share double"),
        str(tmp_path / "csv"),
    )
    assert sorted(load_exported_csv(str(tmp_path / "csv"), store).collect()) == rows


def test_directory_without_valid_header_returns_empty_table(store, tmp_path):
    loaded = load_exported_csv(write_csv_dir(tmp_path, {"empty.csv": ""}), store)
    assert loaded.dtypes == [("row_id", "bigint")] and loaded.isEmpty()


def test_scratch_scope_deletes_only_its_own_scratch_tables(spark, store):
    def write_sample_table(target_store):
        target_store.write("numbers", spark.range(1))
        return Path(target_store.root)

    before_dir = write_sample_table(TableStore.scratch(spark, "test"))
    with scratch_scope(spark):
        with scratch_scope(spark):
            inner_dir = write_sample_table(TableStore.scratch(spark, "test"))
        outer_dir = write_sample_table(TableStore.scratch(spark, "test"))
        output_dir = write_sample_table(store)
        assert outer_dir.exists() and not inner_dir.exists()
    after_dir = write_sample_table(TableStore.scratch(spark, "test"))
    assert (
        before_dir.exists()
        and output_dir.exists()
        and after_dir.parent == before_dir.parent
        and not outer_dir.exists()
    )
