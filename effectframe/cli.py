"""Command-line interface with one subcommand per job, each taking an input and an output directory."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame

from effectframe.jobs import analysis, forecast, ingest, prepare
from effectframe.models.effects import EffectsModel
from effectframe.plans.catalogue import Query, named_queries, describe_query
from effectframe.sales.leaderboard import FACTORS, PENALTY, TITLE_FOLDS, Protocol
from effectframe.sales.splitting import STANDARD_SPLIT, SplitRule
from effectframe.sales.staging import CATEGORY_COLUMNS, CHART_CSV, stage
from effectframe.settings import create_session_builder
from effectframe.sources.csv_files import stream_lines
from effectframe.sources.store import TableStore, scratch_scope
from effectframe.sources.tables import read_validated_table, stream_table
from effectframe.streaming import feed, landing

Command = Callable[[argparse.Namespace, TableStore], None]
OptionsBuilder = Callable[[argparse.ArgumentParser], None]

_FEED_JOBS = {
    "releases": feed.upsert_releases,
    "tiers": feed.count_tiers,
    "platforms": feed.track_platform_effects,
}
_MODEL_FEED_JOBS = {"scores": feed.score_scrapes, "errors": feed.monitor_error}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command on the Spark session configured by ``spark-submit``, or on a local session."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("effectframe").setLevel(logging.INFO)
    spark = create_session_builder(f"effectframe {args.command}").getOrCreate()
    with scratch_scope(spark):
        args.run(args, TableStore(spark, args.output))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="effectframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, input_help: str, *option_builders: OptionsBuilder
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument("input", help=input_help)
        command.add_argument("output", help="folder for the tables that the job writes")
        command.set_defaults(run=handler)
        for add_options in option_builders:
            add_options(command)
        return command

    csv_help = "folder of scraped CSV files"
    tables_help = "folder of Parquet input tables"
    add_command(
        "analysis",
        _analysis,
        csv_help,
        _layout_options,
        _split_options,
        _protocol_options,
    )
    add_command("ingest", _ingest, csv_help, _layout_options)
    add_command("load-csv", _load_csv, csv_help, _record_options)
    add_command(
        "import-csv", _import_csv, "folder of exported CSV files that have a row_id"
    )
    add_command(
        "csv-report",
        _csv_report,
        csv_help,
        _record_options,
        _split_options,
        _protocol_options,
    )
    add_command("report", _report, tables_help, _split_options, _protocol_options)
    add_command("stage", _stage, tables_help)
    add_command("split", _split, tables_help, _split_options)
    add_command("merge", _merge, tables_help)
    add_command("export", _export, tables_help)
    add_command("refresh", _refresh, tables_help, _split_options)
    add_command("train", _train, tables_help, _factor_options, _penalty_options)
    add_command("tune", _tune, tables_help, _factor_options, _fold_options)
    add_command("forecast", _forecast, tables_help)
    add_command("best-forecast", _best_forecast, tables_help, _split_options)
    add_command("query", _query, tables_help, _query_options)
    add_command("watch-csv", _watch_csv, csv_help, _layout_options, _stream_options)
    add_command("watch-feed", _watch_feed, tables_help, _stream_options).add_argument(
        "job", choices=_FEED_JOBS | _MODEL_FEED_JOBS
    )
    return parser


def _layout_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--extra-fields",
        nargs="+",
        default=[],
        metavar="NAME",
        help="text fields that follow the fourteen usual ones",
    )


def _record_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--multiline", action="store_true", help="let quoted fields span lines"
    )


def _split_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--test-share",
        type=_share,
        default=STANDARD_SPLIT.test_share,
        help="of each quartile (default: %(default)s)",
    )
    command.add_argument(
        "--seed",
        type=int,
        default=STANDARD_SPLIT.seed,
        help="of the split (default: %(default)s)",
    )


def _protocol_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--protocol",
        choices=[protocol.value for protocol in Protocol],
        default=Protocol.ORIGINAL.value,
        help="how models are scored; only holdout estimates real error (default: %(default)s)",
    )


def _factor_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--factors",
        nargs="+",
        choices=CATEGORY_COLUMNS,
        default=FACTORS,
        help="in the order fitted",
    )


def _penalty_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--penalty",
        type=float,
        default=PENALTY,
        help="shrinks rare levels (default: %(default)s)",
    )


def _fold_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--folds",
        type=int,
        default=TITLE_FOLDS.count,
        help="dealt by title (default: %(default)s)",
    )


def _query_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("query", type=_named_query, help="one of those below")
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {describe_query(query)}"
        for name, query in named_queries().items()
    )


def _stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )
    command.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )


def _share(text: str) -> Fraction:
    with suppress(ValueError, ZeroDivisionError):
        if 0 < (fraction := Fraction(text)) < 1:
            return fraction
    raise argparse.ArgumentTypeError(
        f"expected a share between 0 and 1, such as 0.2 or 1/3, got {text!r}"
    )


def _named_query(name: str) -> Query:
    queries = named_queries()
    if name not in queries:
        raise argparse.ArgumentTypeError(f"no query {name!r}; --help lists them")
    return queries[name]


def _read_input_table(
    args: argparse.Namespace, output: TableStore, name: str = "game_releases"
) -> DataFrame:
    return read_validated_table(output.spark, args.input, name)


def _build_split_rule(args: argparse.Namespace) -> SplitRule:
    return SplitRule(args.test_share, args.seed)


def _analysis(args: argparse.Namespace, output: TableStore) -> None:
    """Load, split and profile scraped CSV files, and compare the seven models."""
    layout = CHART_CSV.with_extra_fields(*args.extra_fields)
    split_config = _build_split_rule(args)
    leaderboard_df = analysis.run_analysis(
        args.input, output, layout, split_config, Protocol(args.protocol)
    )
    _check_load(output)
    leaderboard_df.orderBy("model_id").show(truncate=False)


def _ingest(args: argparse.Namespace, output: TableStore) -> None:
    """Load scraped CSV files into a staged table."""
    ingest.ingest_csv(
        args.input, output, CHART_CSV.with_extra_fields(*args.extra_fields)
    )
    _check_load(output)


def _load_csv(args: argparse.Namespace, output: TableStore) -> None:
    """Load CSV files with arbitrary columns, using their headers and inferring the types."""
    ingest.load_by_header(args.input, output, args.multiline)
    _check_load(output, "records")


def _import_csv(args: argparse.Namespace, output: TableStore) -> None:
    """Load exported CSV files using their headers, preserving row ids and multiline fields."""
    ingest.load_exported_csv(args.input, output)
    _check_load(output, "records")


def _csv_report(args: argparse.Namespace, output: TableStore) -> None:
    """Load CSV files using their headers and write the sales report tables."""
    summary_df = analysis.write_report_from_csv(
        args.input,
        output,
        _build_split_rule(args),
        Protocol(args.protocol),
        args.multiline,
    )
    _check_load(output, "records")
    summary_df.show(truncate=False)


def _check_load(output: TableStore, table_name: str = "staged") -> None:
    """Log quarantined line counts by reason, and exit with an error if every line was quarantined."""
    counts_by_reason = dict(
        output.read("quarantine").groupBy("reason").count().collect()
    )
    if not counts_by_reason:
        return
    if output.read(table_name).isEmpty():
        raise SystemExit(
            f"Every line was quarantined: {counts_by_reason}. See the table quarantine in {output.root}."
        )
    logging.getLogger(__name__).warning("Quarantined lines: %s", counts_by_reason)


def _report(args: argparse.Namespace, output: TableStore) -> None:
    """Write the sales report tables."""
    analysis.write_report(
        _read_input_table(args, output),
        output,
        _build_split_rule(args),
        Protocol(args.protocol),
    ).show(truncate=False)


def _stage(args: argparse.Namespace, output: TableStore) -> None:
    """Clean the raw listings."""
    prepare.stage_releases(_read_input_table(args, output), output)


def _split(args: argparse.Namespace, output: TableStore) -> None:
    """Write the stratified train and test sets."""
    prepare.split_releases(
        stage(_read_input_table(args, output)), output, _build_split_rule(args)
    )


def _merge(args: argparse.Namespace, output: TableStore) -> None:
    """Merge the latest scrapes into the raw listings."""
    prepare.merge_feed(
        _read_input_table(args, output),
        _read_input_table(args, output, "release_feed"),
        output,
    )


def _export(args: argparse.Namespace, output: TableStore) -> None:
    """Export the raw listings as CSV and Parquet."""
    prepare.export_table(_read_input_table(args, output), "releases", output)


def _refresh(args: argparse.Namespace, output: TableStore) -> None:
    """Merge the latest scrapes, then stage, split and export the listings, preserving all columns."""
    prepare.refresh(
        _read_input_table(args, output),
        _read_input_table(args, output, "release_feed"),
        output,
        _build_split_rule(args),
    )


def _train(args: argparse.Namespace, output: TableStore) -> None:
    """Fit and save a sales model, using five factors by default."""
    forecast.train_model(
        _read_input_table(args, output), output, args.factors, args.penalty
    )


def _tune(args: argparse.Namespace, output: TableStore) -> None:
    """Fit and save a sales model with a cross-validated penalty for each factor."""
    forecast.train_tuned_model(
        _read_input_table(args, output),
        output,
        args.factors,
        replace(TITLE_FOLDS, count=args.folds),
    )


def _forecast(args: argparse.Namespace, output: TableStore) -> None:
    """Score the announced games with the model saved in the output directory."""
    forecast.forecast_sales(_read_input_table(args, output, "announced_games"), output)


def _best_forecast(args: argparse.Namespace, output: TableStore) -> None:
    """Compare the seven models on held-out listings, refit the best and score the announced games with it."""
    announced_df = _read_input_table(args, output, "announced_games")
    forecast.forecast_with_best_model(
        _read_input_table(args, output), announced_df, output, _build_split_rule(args)
    )


def _query(args: argparse.Namespace, output: TableStore) -> None:
    """Write the result of a named query, and show its first rows."""
    output.write(args.query.__name__, args.query(output.spark, args.input)).show()


def _watch_csv(args: argparse.Namespace, output: TableStore) -> None:
    """Load scraped CSV files incrementally as they arrive."""
    lines_df = stream_lines(output.spark, args.input, args.max_files)
    layout = CHART_CSV.with_extra_fields(*args.extra_fields)
    landing.load_landing_files(lines_df, output, args.every, layout).awaitTermination()


def _watch_feed(args: argparse.Namespace, output: TableStore) -> None:
    """Stream feed updates into a table. The scores and errors jobs require a saved model in the output directory."""
    scrapes_df = stream_table(output.spark, args.input, "release_feed", args.max_files)
    if args.job in _MODEL_FEED_JOBS:
        model = EffectsModel.load(output, forecast.MODEL_TABLE)
        query = _MODEL_FEED_JOBS[args.job](scrapes_df, output, model, args.every)
    else:
        query = _FEED_JOBS[args.job](scrapes_df, output, args.every)
    query.awaitTermination()
