"""Tests for CSV parsing and I/O, the table store and session settings. All test data is synthetic."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from effectframe.settings import CHECKPOINT_DIR, get_shared_dir
from effectframe.sources.csv_files import read_csv, read_lines, write_csv
from effectframe.sources.csv_lines import LINE, CsvLayout
from effectframe.sources.store import DerivedTable, TableStore
from effectframe.sources.tables import read_table, require_columns
from tests.compare import assert_same_rows
from tests.made_up import csv_field, frame

LAYOUT = CsvLayout(fields=("name", "middle", "last"), header_prefix="Name,")
LINES_SCHEMA = f"id int, {LINE} string"

SPECIAL_TOKENS = [
    '"',
    ",",
    "\\",
    " ",
    "\t",
    "NA",
    "#",
    "$1",
    "\x00",
    "\ufeff",
    "\u2028",
    "é",
    "😀",
]
HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def special_text_strategy(*extra_tokens):
    return st.lists(st.sampled_from([*SPECIAL_TOKENS, *extra_tokens]), max_size=5).map(
        "".join
    )


def na_to_none(text):
    return None if text == "NA" else text


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(*[st.tuples(special_text_strategy(), st.booleans())] * 3),
        min_size=60,
        max_size=60,
    )
)
def test_parses_special_characters_in_well_formed_lines(spark, records):
    lines = [
        (i, ",".join(csv_field(*field) for field in record))
        for i, record in enumerate(records)
    ]
    expected = [
        (i, *(na_to_none(text) for text, _ in record))
        for i, record in enumerate(records)
    ]
    assert_same_rows(
        LAYOUT.records(frame(spark, lines, LINES_SCHEMA).repartition(1)), expected
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.none() | special_text_strategy("\n", "\r"), st.none() | st.floats()
        ),
        min_size=60,
        max_size=60,
    )
)
def test_csv_export_round_trips(spark, tmp_path_factory, values):
    df = frame(
        spark,
        [(i, *value) for i, value in enumerate(values)],
        "id bigint, text string, x double",
    )
    path = str(tmp_path_factory.mktemp("export") / "csv")
    write_csv(df, path)
    expected = [
        (i, na_to_none(text), x if x is not None and math.isfinite(x) else None)
        for i, (text, x) in enumerate(values)
    ]
    assert sorted(map(tuple, read_csv(spark, path, df.schema).collect())) == expected


def test_classifies_each_line_independently(spark):
    expected = {
        None: ("blank", None),
        "  ": ("blank", 1),
        'Name,broken"': ("header", None),
        '"open,b,c': ("quoting", None),
        "a,b,c": ("record", 3),
        '12" single,b,c': ("quoting", None),
        '"a" ,b,c': ("quoting", None),
        '"a,b",c': ("too_few", 2),
        "NA,,,": ("too_many", 4),
        '"NA",b,c': ("no_name", 3),
        " NA,b,c": ("record", 3),
        '"' + '"",' * 100_000 + '",b,c': ("record", 3),
    }
    classified_df = LAYOUT.classify(frame(spark, enumerate(expected), LINES_SCHEMA))
    assert {
        row[LINE]: (row.kind, row.n_fields) for row in classified_df.collect()
    } == expected


def test_infers_text_type_from_single_non_numeric_value(spark):
    lines_df = frame(spark, enumerate(["1,1,", " 2 ,.5,NA", "1d,3, "]), LINES_SCHEMA)
    expected = [
        (1, "name", 0, 2, 0, 1, "text"),
        (2, "middle", 0, 2, 1, 0, "decimal"),
        (3, "last", 3, 0, 0, 0, "unknown"),
    ]
    assert_same_rows(LAYOUT.infer_types(lines_df), expected)


def test_casts_only_columns_without_text_values_to_numeric(spark):
    typed_df = LAYOUT.typed_records(
        frame(spark, enumerate(["1,1,", ", .5 ,NA", "1d,,", "cut off,x"]), LINES_SCHEMA)
    )
    assert [data_type for _, data_type in typed_df.dtypes] == [
        "int",
        "string",
        "double",
        "double",
    ]
    assert_same_rows(
        typed_df, [(0, "1", 1.0, None), (1, "", 0.5, None), (2, "1d", None, None)]
    )


def test_layout_rejects_duplicate_field_names():
    with pytest.raises(ValueError, match="name of its own"):
        LAYOUT.with_extra_fields("Name")


def test_read_lines_includes_source_file_name(spark, tmp_path):
    (tmp_path / "a b+c%20.csv").write_bytes(b"one\r\ntwo")
    lines_df = read_lines(spark, str(tmp_path)).select("file_name", LINE)
    assert_same_rows(lines_df, [("a b+c%20.csv", "one"), ("a b+c%20.csv", "two")])


def test_schema_validation_reports_missing_and_mistyped_columns(spark, odd_tables):
    releases_df = read_table(spark, odd_tables, "game_releases")
    with pytest.raises(ValueError, match="genre is missing; na_sales is string"):
        require_columns(
            releases_df.drop("genre").withColumn("na_sales", releases_df.name),
            "game_releases",
        )


def test_write_can_overwrite_its_source_table(spark, store):
    store.write("numbers", spark.range(3))
    store.write("numbers", store.read("numbers").filter("id > 0"))
    assert_same_rows(store.read("numbers"), [(1,), (2,)])


def test_failed_write_leaves_table_missing_until_rewritten(spark, store):
    store.write("numbers", spark.range(9))
    with pytest.raises(Exception, match="stopped"):
        store.write(
            "numbers",
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id"),
        )
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    store.write("numbers", spark.range(1))
    assert_same_rows(store.read("numbers"), [(0,)])


def test_derived_table_is_built_from_materialized_source(spark, store):
    derived_tables = {
        f"plus_{n}": DerivedTable(
            f"plus_{n - 1}", lambda df: df.selectExpr("id + 1 AS id")
        )
        for n in range(1, 11)
    }
    written_tables = store.write_all(
        {"plus_0": lambda: spark.range(1), **derived_tables}
    )
    assert_same_rows(written_tables["plus_10"], [(10,)])


def test_batch_replay_is_idempotent(spark, store):
    for batch_id in (0, 1, 1, 2):
        store.write_part("numbers", batch_id, spark.range(batch_id, batch_id + 1))
    assert_same_rows(store.read("numbers"), [(0,), (1,), (2,)])


def test_store_does_not_overwrite_unmanaged_directories(spark, store):
    notes_path = Path(store.root) / "numbers" / "notes.txt"
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep me")
    with pytest.raises(FileExistsError):
        store.write("numbers", spark.range(1))
    for name in ("", ".", "..", "a/..", "_tables"):
        with pytest.raises(ValueError, match="name"):
            store.write(name, spark.range(1))
    assert notes_path.read_text() == "keep me"


def test_scratch_store_uses_configured_checkpoint_dir(spark):
    assert TableStore.scratch(spark, "job").root.startswith(
        spark.conf.get(CHECKPOINT_DIR)
    )


def test_cluster_session_requires_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(cluster_session)
