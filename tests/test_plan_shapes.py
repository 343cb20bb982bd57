"""Physical plan tests: scan counts, column pruning, predicate pushdown and operator choice."""

import contextlib
import io
import re

import pytest

from effectframe.models.solver import fit_grid
from effectframe.models.tally import compute_sufficient_stats
from effectframe.plans import (
    charts,
    diagnostics,
    effects,
    experiments,
    inputs,
    leaderboards,
    loading,
    profiles,
)
from effectframe.sales.leaderboard import FACTORS, PENALTY_GRID
from effectframe.sales.staging import TARGET
from effectframe.sources.csv_records import scan_records
from effectframe.sources.store import TableStore
from tests import made_up


def get_explain_output(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.fixture
def plans_of(spark, monkeypatch):
    """Return a function that runs a query and captures its plans, including checkpoints and table writes."""
    dataframe_cls, plans = type(spark.range(1)), []

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(get_explain_output(df))
            return action(df)

        return wrapper

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_capture(getattr(dataframe_cls, name))
        )

    original_write = TableStore.write

    def write_with_plan_capture(store, name, df, **options):
        plans.append(get_explain_output(df))
        return original_write(store, name, df, **options)

    monkeypatch.setattr(TableStore, "write", write_with_plan_capture)

    def run_query(query, session, tables_dir):
        query(session, tables_dir).collect()
        return "\n".join(plans)

    return run_query


@pytest.mark.parametrize(
    ("query", "n_scans"),
    [
        (experiments.cross_validated_penalty, 1),
        (experiments.factor_order_search, 1),
        (experiments.factor_penalty_sweep, 1),
        (experiments.regional_models, 1),
        (experiments.yearly_backtest, 1),
        (diagnostics.variance_explained, 1),
        (diagnostics.factor_overlap, 1),
        (diagnostics.factor_drift, 1),
        (profiles.table_summary, 1),
        (profiles.rank_correlation, 1),
        (profiles.correlation_pairwise, 1),
        (charts.market_breakdown, 1),
        (effects.effects_predict, 2),
        (charts.chart_places, 2),
        (leaderboards.holdout_leaderboard, 3),
        (profiles.train_histograms, 3),
    ],
)
def test_query_has_expected_scan_count_and_stays_in_jvm(
    spark, odd_tables, plans_of, query, n_scans
):
    plans = plans_of(query, spark, odd_tables)
    assert len(re.findall(r"Location: .*game_releases", plans)) == n_scans
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas|Arrow", plans)


@pytest.mark.parametrize("query", [effects.publisher_residuals, charts.chart_places])
def test_large_lookup_table_uses_salted_join(large_spark, odd_tables, plans_of, query):
    plans = plans_of(query, large_spark, odd_tables)
    assert re.search(r"SortMergeJoin\s+Left keys.*_salt", plans)


def test_rescoring_shares_one_extra_scan_across_models(spark, tmp_path, plans_of):
    listings = [
        {"row_id": n, "name": "Made up", "genre": str(n % 3), "na_sales": n % 3 * 1e6}
        for n in range(3000)
    ]
    tables_dir = made_up.write_tables(tmp_path, {"game_releases": listings})
    plans = plans_of(experiments.cross_validated_penalty, spark, tables_dir)
    assert len(re.findall(r"Location: .*game_releases", plans)) == 2
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas|Arrow", plans)


def test_csv_ingest_scans_text_once(spark, odd_tables, plans_of):
    assert (
        len(
            re.findall(r"\) Scan text", plans_of(loading.csv_ingest, spark, odd_tables))
        )
        == 1
    )


def test_multiline_record_scan_avoids_shuffle_and_sort(spark, tmp_path, plans_of):
    (tmp_path / "a.csv").write_text('row_id,name\n1,"made\nup"\n')
    plans = plans_of(scan_records, spark, str(tmp_path)).split("== Physical Plan ==")
    (scan_plan,) = (plan for plan in plans if "Scan text" in plan)
    assert not re.search("Exchange|Sort|Window", scan_plan)


def test_header_detection_prefilters_lines_with_broadcast_semi_join(
    spark, odd_tables, plans_of
):
    plans = plans_of(loading.csv_header_load, spark, odd_tables).split(
        "== Physical Plan =="
    )
    (header_plan,) = (plan for plan in plans if "min_by(line_text" in plan)
    assert "BroadcastHashJoin LeftSemi" in header_plan


def test_filters_and_projections_are_pushed_down(spark, odd_tables):
    plan = get_explain_output(
        compute_sufficient_stats(
            inputs.sales_history(spark, odd_tables), [TARGET], ["platform"]
        ).table
    )
    assert "ReadSchema: struct<name:string,platform:string,na_sales:double>" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(name\)", plan)
    best_sellers_plan = get_explain_output(charts.best_sellers(spark, odd_tables))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(na_sales", best_sellers_plan
    )


def test_stratified_split_avoids_shuffle_and_join(spark, odd_tables):
    assert not re.search(
        "Exchange|Join|Window",
        get_explain_output(inputs.stratified_train(spark, odd_tables)),
    )


def test_holdout_table_is_broadcast_only_when_small(spark, large_spark, odd_tables):
    assert "hashpartitioning" not in get_explain_output(
        inputs.holdout_history(spark, odd_tables)
    )
    assert "Broadcast" not in get_explain_output(
        inputs.holdout_history(large_spark, odd_tables)
    )


def test_plan_does_not_grow_with_penalty_grid(spark, odd_tables):
    stats = compute_sufficient_stats(
        inputs.sales_history(spark, odd_tables), [TARGET], FACTORS
    )
    single_plan, grid_plan = (
        get_explain_output(fit_grid(stats, penalties).levels)
        for penalties in ([5.0], PENALTY_GRID)
    )
    for operator in ("Join", "HashAggregate", "Scan"):
        assert single_plan.count(operator) == grid_plan.count(operator)
