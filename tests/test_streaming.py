"""Streaming job tests covering multiple micro-batches, out-of-order arrival and crash recovery."""

import random
from datetime import UTC, datetime
from itertools import count, groupby
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from effectframe.plans import sql
from effectframe.plans.inputs import sales_history
from effectframe.sales.leaderboard import fit_sales_model
from effectframe.sources.csv_files import stream_lines
from effectframe.sources.store import TableStore
from effectframe.sources.tables import stream_table, table_path
from effectframe.streaming import feed, landing
from effectframe.streaming.latest_table import UpsertTable
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows


def run_with_injected_crashes(run_job, monkeypatch):
    """Retry a micro-batch until it succeeds, injecting a crash one write later on each attempt."""
    original_replace = TableStore.replace
    for crash_after in count(1):
        write_counter = count(1)

        def replace_then_crash(*args):
            path = original_replace(*args)
            if next(write_counter) == crash_after:
                raise InterruptedError
            return path

        with monkeypatch.context() as patch:
            patch.setattr(TableStore, "replace", replace_then_crash)
            try:
                run_job()
            except StreamingQueryException as error:
                assert "InterruptedError" in str(error)
            else:
                assert crash_after > 1
                return


@pytest.fixture(scope="module")
def model(spark, odd_tables):
    return fit_sales_model(sales_history(spark, odd_tables))


@pytest.mark.parametrize(
    ("statement", "job", "needs_model", "table"),
    [
        ("stream_upsert_releases", feed.upsert_releases, False, feed.RELEASES),
        (
            "stream_platform_effects",
            feed.track_platform_effects,
            False,
            feed.PLATFORM_EFFECTS,
        ),
        ("stream_tier_counts", feed.count_tiers, False, feed.TIER_COUNTS),
        ("stream_score_feed", feed.score_scrapes, True, feed.SCORES),
        ("stream_error_monitor", feed.monitor_error, True, feed.ERRORS),
    ],
)
def test_feed_jobs_recover_from_crash_at_any_write(
    spark,
    odd_tables,
    model,
    store,
    tmp_path,
    monkeypatch,
    statement,
    job,
    needs_model,
    table,
):
    scrapes = made_up.odd_tables()["release_feed"]
    landing_dir = Path(table_path(str(tmp_path), "release_feed"))
    landing_dir.mkdir()

    def run_job():
        stream_df = stream_table(
            spark, str(tmp_path), "release_feed", max_files_per_batch=1
        )
        job(stream_df, store, *([model] if needs_model else [])).awaitTermination()

    for part in range(3):
        made_up.write_table(
            landing_dir / f"{part}.parquet", "release_feed", scrapes[part::3]
        )
        if part == 1:
            run_with_injected_crashes(run_job, monkeypatch)
        else:
            run_job()
    actual_df = (
        feed.latest_releases(store).read()
        if table == feed.RELEASES
        else store.read(table)
    )
    assert_matches_sql(actual_df, sql.statement(statement), odd_tables)


def test_landing_files_load_exactly_once_despite_crash_at_any_write(
    spark, store, tmp_path, monkeypatch
):
    lines = sorted(
        made_up.odd_tables()["scrape_lines"], key=lambda line: line["line_id"]
    )
    lines = [
        line | {"file_name": f"chart {i // 150}.csv"} for i, line in enumerate(lines)
    ]
    tables_dir = made_up.write_tables(tmp_path, {"scrape_lines": lines})
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_job():
        landing.load_landing_files(
            stream_lines(spark, str(landing_dir)), store
        ).awaitTermination()

    for file_name, file_lines in groupby(lines, key=lambda line: line["file_name"]):
        # A byte order mark at the start of a file is stripped; one that is part of a line is kept as data.
        (landing_dir / file_name).write_text(
            "\n".join(line["line_text"] or "" for line in file_lines),
            encoding="utf-8-sig",
        )
        run_with_injected_crashes(run_job, monkeypatch)

    assert_matches_sql(
        landing.read_load_report(store), sql.statement("stream_csv_ingest"), tables_dir
    )
    records_sql = f"SELECT * EXCLUDE (row_id) FROM ({sql.statement('csv_ingest')})"
    assert_matches_sql(
        landing.read_landed_records(store).drop("file_name"), records_sql, tables_dir
    )
    rejects_sql = f"SELECT * EXCLUDE (line_id) FROM ({sql.statement('csv_rejects')})"
    assert_matches_sql(landing.read_quarantined_lines(store), rejects_sql, tables_dir)


def test_upsert_table_keeps_latest_rows_and_compacts_across_batches(spark, store):
    table = UpsertTable(store, "prices", "item", ["version"])
    latest_by_key = {}
    rng = random.Random(3)
    versions = iter(rng.sample(range(100), 100))
    for batch_id in range(18):
        batch = [
            (rng.randrange(12), next(versions), rng.choice([None, 1.0, 2.0]))
            for _ in range(batch_id % 4)
        ]
        table.upsert(
            made_up.frame(spark, batch, "item int, version int, price double"), batch_id
        )
        for row in batch:
            latest_by_key[row[0]] = max(
                row, latest_by_key.get(row[0], row), key=lambda candidate: candidate[1]
            )
        if batch_id in (0, 2, 7, 17):
            assert_same_rows(table.read(), latest_by_key.values())
    assert len(list(Path(store.root, "prices").iterdir())) == 5


def test_superseded_scrapes_are_fully_retracted_from_platform_effects(
    spark, store, tmp_path
):
    landing_dir = Path(table_path(str(tmp_path), "release_feed"))
    landing_dir.mkdir()
    updates = [
        (1, "A", 0.1),
        (2, "A", 1e300),
        (3, "Gone", 7.0),
        (2, None, 0.3),
        (3, "Gone", None),
    ]
    for scrape_id, (row_id, platform, sales) in enumerate(updates):
        scrape = {
            "scrape_id": scrape_id,
            "row_id": row_id,
            "scraped_at": datetime(2021, 3, 1, tzinfo=UTC),
            "name": "x",
        }
        scrape |= {"platform": platform, "na_sales": sales}
        made_up.write_table(
            landing_dir / f"{scrape_id}.parquet", "release_feed", [scrape]
        )
    stream_df = stream_table(
        spark, str(tmp_path), "release_feed", max_files_per_batch=1
    )
    feed.track_platform_effects(stream_df, store).awaitTermination()
    assert_same_rows(
        store.read(feed.PLATFORM_EFFECTS),
        [("A", 1, 0.2, -0.1 / 6), (None, 1, 0.2, 0.1 / 6)],
    )


def test_starting_stream_preserves_session_config(spark, odd_tables, store):
    original_conf = spark.conf.getAll
    feed.count_tiers(
        stream_table(spark, odd_tables, "release_feed"), store
    ).awaitTermination()
    assert spark.conf.getAll == original_conf
