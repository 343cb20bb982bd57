"""End-to-end tests for the batch jobs and the CLI."""

from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from effectframe.cli import main
from effectframe.jobs.analysis import write_report
from effectframe.jobs.ingest import ingest_csv
from effectframe.jobs.prepare import (
    export_table,
    merge_feed,
    refresh,
    split_releases,
    stage_releases,
)
from effectframe.models.effects import EffectsModel
from effectframe.plans import sql
from effectframe.sales import report
from effectframe.sales.splitting import SplitRule
from effectframe.sources.csv_files import read_csv
from effectframe.sources.store import TableStore
from effectframe.sources.tables import LISTING_COLUMNS, read_table
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import HEADER, WORKED_EXAMPLE


def count_rows_on_disk(store, name):
    """Return the row count seen by external readers that bypass the store and read the table directory."""
    n_rows = pq.read_table(f"{store.root}/{name}").num_rows
    assert store.spark.read.parquet(f"{store.root}/{name}").count() == n_rows
    return n_rows


@pytest.mark.parametrize("partition_bytes", ["60", "1g"])
def test_ingest_assigns_unique_row_ids_across_files_with_same_name(
    spark, tmp_path, partition_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", partition_bytes)
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    files = [
        tmp_path / "csv" / folder / name
        for name in ("a.csv", "b.csv")
        for folder in ("day=1", "day=2", "late/x")
    ]
    for file in files:
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("".join(f"{file} {number}{',' * 13}\n" for number in range(3)))
    staged_df = ingest_csv(
        str(tmp_path / "csv"), TableStore(session, str(tmp_path / "output"))
    )
    names = [f"{file} {number}" for file in files for number in range(3)]
    assert_same_rows(staged_df.select("row_id", "name"), enumerate(names, start=1))


def test_all_jobs_preserve_extra_columns(spark, odd_tables, store):
    extra_columns = ["row_id AS `a.b`", "'own' AS status", "array(1) AS subset"]
    raw_df = read_table(spark, odd_tables, "game_releases").selectExpr(
        "*", *extra_columns
    )
    feed_df = read_table(spark, odd_tables, "release_feed").selectExpr(
        "*", "scrape_id AS crawler"
    )
    staged_df = stage_releases(raw_df, store)
    for df in (
        staged_df,
        split_releases(staged_df, store),
        export_table(raw_df, "releases", store),
    ):
        assert_same_rows(
            df.selectExpr("`a.b` = row_id", "status").distinct(), [(True, "own")]
        )

    exported_df = refresh(raw_df, feed_df, store)
    loaded_ids = {row.row_id for row in raw_df.collect()}
    for df in (exported_df, store.read("merged"), store.read("split")):
        for row in df.collect():
            assert row.crawler == row.scrape_id
            expected = (
                [row.row_id, "own", [1]] if row.row_id in loaded_ids else [None] * 3
            )
            assert [row["a.b"], row.status, row.subset] == expected
    assert_same_rows(
        export_table(exported_df, "again", store).select("scraped_at"),
        exported_df.select("scraped_at"),
    )


def test_row_ids_follow_file_and_line_order_regardless_of_partitioning(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    source_dir, expected = tmp_path / "csv", []
    source_dir.mkdir()
    for file_name, n_records in {"B.csv": 3, "a.csv": 900, "c.csv": 20}.items():
        lines = [HEADER]
        for number in range(n_records):
            # Add a synthetic truncated line after each valid record.
            lines += [f"{file_name} {number}" + "," * 13, "cut,off"]
            expected.append((len(expected) + 1, f"{file_name} {number}"))
        (source_dir / file_name).write_text("\n".join(lines))

    store = TableStore(session, str(tmp_path / "output"))
    assert_same_rows(
        ingest_csv(str(source_dir), store).select("row_id", "name"), expected
    )
    quarantine_counts = store.read("quarantine").groupBy("file_name", "reason").count()
    assert_same_rows(
        quarantine_counts,
        [("B.csv", "too_few", 3), ("a.csv", "too_few", 900), ("c.csv", "too_few", 20)],
    )


def test_interrupted_analysis_can_be_rerun(store, tmp_path, monkeypatch):
    def raise_interrupted(_listings):
        raise InterruptedError

    source_dir = tmp_path / "csv"
    source_dir.mkdir()
    (source_dir / "chart.csv").write_text(WORKED_EXAMPLE)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(report, "correlations", raise_interrupted)
        main(["analysis", str(source_dir), store.root])
    assert store.exists("staged") and not store.exists("correlation_matrix")

    main(["analysis", str(source_dir), store.root])
    expected_counts = {"staged": 16, "quarantine": 1, "split": 16, "leaderboard": 7}
    expected_counts |= {"correlation_matrix": 121, "top_n_with_ties": 10}
    assert {
        name: count_rows_on_disk(store, name) for name in expected_counts
    } == expected_counts
    assert_same_rows(
        store.read("split").where("subset = 'test'").select("row_id"),
        [(8,), (14,), (15,), (16,)],
    )


def test_analysis_supports_extra_fields_custom_split_and_holdout_protocol(
    store, tmp_path
):
    source_dir = tmp_path / "csv"
    source_dir.mkdir()
    (source_dir / "chart.csv").write_text(
        WORKED_EXAMPLE.replace("\n", ',"Studio, Ltd",NA\n')
    )
    options = [
        "--extra-fields",
        "developer",
        "rating",
        "--test-share",
        "1/2",
        "--seed",
        "7",
        "--protocol",
        "holdout",
    ]
    main(["analysis", str(source_dir), store.root, *options])

    assert_same_rows(
        store.read("staged").select("developer", "rating"), [("Studio, Ltd", None)] * 16
    )
    assert (
        store.read("missing_by_column").where("sort_order = 1").first().column_name
        == "rating"
    )
    rows = (
        store.read("split").withColumn("is_test", F.expr("subset = 'test'")).toPandas()
    )
    is_test = SplitRule(Fraction(1, 2), seed=7).plan(store.read("staged")).is_test(7)
    assert_same_rows(
        store.read("staged").where(is_test).select("row_id"),
        zip(rows.row_id[rows.is_test]),
    )
    platform_model = store.read("leaderboard").where("model_id = 2").first()
    residuals = brute_force.compute_residuals(rows, ["platform"], penalty=0)[
        rows.is_test
    ]
    assert (platform_model.n_test, platform_model.rmse) == (
        8,
        pytest.approx(brute_force.rmse(residuals)),
    )


def test_ingest_fails_when_all_lines_are_quarantined(store, tmp_path):
    source_dir = tmp_path / "csv"
    source_dir.mkdir()
    (source_dir / "chart.csv").write_text(WORKED_EXAMPLE.replace("\n", ",undeclared\n"))
    with pytest.raises(SystemExit, match="'too_many': 17"):
        main(["ingest", str(source_dir), store.root])


@pytest.mark.parametrize("share", ["0", "1", "1/0", "half"])
def test_split_rejects_invalid_test_share(tmp_path, capsys, share):
    with pytest.raises(SystemExit):
        main(["split", str(tmp_path), str(tmp_path), "--test-share", share])
    assert "between 0 and 1" in capsys.readouterr().err


def test_split_preserves_staged_rows_and_counts_null_sales(odd_tables, store):
    main(["split", odd_tables, store.root])
    split_df = store.read("split")
    assert_matches_sql(
        split_df.drop("subset"), sql.statement("stage_table"), odd_tables
    )
    sizes = dict(store.read("split_sizes").collect())
    assert sizes.keys() == {"train", "test", "set_aside"}
    assert sizes["set_aside"] == split_df.where("na_sales IS NULL").count()


def test_merge_feed_is_idempotent(spark, odd_tables, store):
    main(["merge", odd_tables, store.root])
    expected = store.read("merged").drop("status").collect()
    remerged_df = merge_feed(
        store.read("merged"), read_table(spark, odd_tables, "release_feed"), store
    )
    assert_same_rows(remerged_df.drop("status"), expected)


def test_repeated_export_writes_csv_with_headers_and_parquet_without_duplicates(
    spark, odd_tables, store
):
    releases_df = read_table(spark, odd_tables, "game_releases")
    export_table(releases_df.repartition(3), "releases", store)
    main(["export", odd_tables, store.root])
    csv_df = read_csv(spark, f"{store.root}/releases_csv", releases_df.schema)
    assert (
        count_rows_on_disk(store, "releases_parquet")
        == csv_df.count()
        == releases_df.count()
    )
    csv_dir = store.complete_path("releases_csv")
    headers = {
        file.read_text(encoding="utf-8").partition("\n")[0]
        for file in Path(csv_dir).glob("*.csv")
    }
    assert headers == {",".join(["row_id", *LISTING_COLUMNS])}
    names_df = store.read("releases_parquet").select("row_id", "name")
    assert_matches_sql(names_df, "SELECT row_id, name FROM game_releases", odd_tables)


def test_forecasts_use_saved_model(odd_tables, store):
    with pytest.raises(FileNotFoundError, match="sales_model"):
        main(["forecast", odd_tables, store.root])
    main(["train", odd_tables, store.root])
    main(["forecast", odd_tables, store.root])
    main(["watch-feed", odd_tables, store.root, "scores"])
    assert_matches_sql(
        store.read("forecasts"), sql.statement("score_announced_games"), odd_tables
    )
    assert_matches_sql(
        store.read("feed_scores"), sql.statement("stream_score_feed"), odd_tables
    )


def test_train_supports_custom_factors_and_penalty(odd_tables, store):
    main(
        [
            "train",
            odd_tables,
            store.root,
            "--factors",
            "publisher",
            "genre",
            "--penalty",
            "2.5",
        ]
    )
    main(["forecast", odd_tables, store.root])
    model = EffectsModel.load(store, "sales_model")
    assert (list(model.factor_types), model.penalty) == (["publisher", "genre"], 2.5)
    assert store.read("forecasts").where("prediction IS NULL OR n_unseen > 2").isEmpty()


def test_help_lists_named_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert (
        "charts.best_sellers\n    List the ten best sellers" in capsys.readouterr().out
    )


def test_cli_runs_named_query(odd_tables, store, capsys):
    main(["query", odd_tables, store.root, "charts.tier_frequency"])
    assert_matches_sql(
        store.read("tier_frequency"), sql.statement("tier_frequency"), odd_tables
    )
    with pytest.raises(SystemExit):
        main(["query", odd_tables, store.root, "charts.nothing"])
    assert "no query 'charts.nothing'" in capsys.readouterr().err
