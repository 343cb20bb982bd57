"""Test the shared operator utilities: salted joins, prefix sums, connected components and scratch tables."""

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from effectframe.llm.support import workspace
from effectframe.llm.support.components import connected_components
from effectframe.llm.support.skew import salted_join, with_prefix_sum
from effectframe.llm.support.workspace import Workspace
from effectframe.sources.store import scratch_scope
from tests.llm.corpus import table


def test_salted_join_spreads_hot_key_across_tasks(large_spark):
    skewed_df = large_spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, id, 7) AS key"
    )
    lookup_df = large_spark.range(20_000).selectExpr("id AS key", "string(id) AS name")
    joined = salted_join(skewed_df, lookup_df, "key", "left")
    assert Counter(joined.collect()) == Counter(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    assert (
        "SortMergeJoin [key"
        in (plan := joined._jdf.queryExecution().executedPlan().toString())
        and "_salt" in plan
    )


def test_bucketed_prefix_sum_matches_window_sum_and_shuffles_rows_once(large_spark):
    df = large_spark.range(5000).selectExpr(
        "id", "nullif(least(id % 9, 2), 2) AS group", "id % 7 AS n"
    )
    actual = with_prefix_sum(
        df, "before", F.col("n"), ["group"], F.expr("id div 100"), ["id"]
    )
    expected = df.withColumn(
        "before",
        F.sum("n").over(Window.partitionBy("group").orderBy("id")) - F.col("n"),
    )
    # One exchange shuffles the input rows; the others are for the subtotals.
    assert actual._jdf.queryExecution().executedPlan().toString().count("Exchange") <= 4
    assert Counter(actual.collect()) == Counter(expected.collect())


def test_connected_components_handles_long_path_large_star_self_loop_and_duplicate_edge(
    either_spark,
):
    path = random.Random(0).sample(range(-30, 30), 60)
    edges = [
        *pairwise(path),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (5000, 5000),
        (6001, 6000),
        (6000, 6001),
    ]
    expected = {
        **dict.fromkeys(range(-29, 30), -30),
        **dict.fromkeys([*range(1001, 1500), 2000], 1000),
        6001: 6000,
    }
    with Workspace(either_spark, "test") as ws:
        assert (
            dict(
                connected_components(
                    table(either_spark, edges, "a long, b long"), ws
                ).collect()
            )
            == expected
        )


def test_workspace_uses_checkpoint_dir_and_deletes_only_intermediate_tables(spark):
    with Workspace(spark, "test") as ws:
        temp_path, result_path = (
            Path(urlparse(write(spark.range(3)).inputFiles()[0]).path)
            for write in (ws.store, ws.keep)
        )
        assert temp_path.exists() and temp_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert result_path.exists() and not temp_path.exists()


@pytest.mark.parametrize(("n_rows", "files_per_core"), [(5000, 1), (10**13, 3)])
def test_only_small_tables_are_coalesced_on_write(spark, n_rows, files_per_core):
    session = spark.newSession()
    n_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 3 * n_cores)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with Workspace(session, "test") as ws:
        ws.expect_rows(n_rows)
        stored = ws.store(
            session.range(10_000).selectExpr("id div 2 AS half").distinct()
        )
        assert len(stored.inputFiles()) == files_per_core * n_cores
        assert sorted(row.half for row in stored.collect()) == list(range(5000))


def test_scratch_scope_deletes_result_tables_on_exit(spark):
    with scratch_scope(spark):
        with Workspace(spark, "test") as ws:
            result_path = Path(urlparse(ws.keep(spark.range(3)).inputFiles()[0]).path)
        assert result_path.exists()
    assert not result_path.exists()


def test_overlapping_writes_restore_session_config(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    session.conf.set(key, "77m")
    first = workspace._override_write_conf(session)
    second = workspace._override_write_conf(session)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert session.conf.get(key) != "77m"
    assert session.conf.get(key) == "77m"
