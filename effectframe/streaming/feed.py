"""Streaming jobs for the rescrape feed, whose events can be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from effectframe.functions.dates import utc_date
from effectframe.models.effects import EffectsModel, fit_effects_from_totals
from effectframe.sales.leaderboard import PENALTY
from effectframe.sales.rescrapes import SCRAPE_VERSION
from effectframe.sales.staging import ROW_ID, TARGET, TIER, stage, filter_with_sales
from effectframe.sources.store import TableStore
from effectframe.sources.tables import LISTING_COLUMNS
from effectframe.streaming.keyed_state import compute_amount_deltas
from effectframe.streaming.latest_table import UpsertTable
from effectframe.streaming.runner import update_running_sums, deduplicate_stream, start

# Output table names.
RELEASES = "latest_releases"
TIER_COUNTS = "daily_tier_counts"
PLATFORM_EFFECTS = "platform_effects"
SCORES, ERRORS = "feed_scores", "weekly_errors"

ERROR_WINDOW_DAYS = 7


def latest_releases(store: TableStore) -> UpsertTable:
    """Return the table maintained by ``upsert_releases``."""
    return UpsertTable(store, RELEASES, ROW_ID, SCRAPE_VERSION)


def upsert_releases(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Stage the feed and upsert each listing's latest named scrape into ``latest_releases``."""
    scrapes_df = stage(feed).select(
        ROW_ID, "scrape_id", "scraped_at", *LISTING_COLUMNS, TIER
    )
    return start(scrapes_df, latest_releases(store).upsert, store, RELEASES, every)


def track_platform_effects(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain a regularised platform model, fitted to each listing's latest scrape, in ``platform_effects``.

    Each listing's latest platform and sales are held in keyed state. Each batch emits deltas that
    are added to exact per-platform sums, so stored listings are never rescanned.
    """

    def refit_effects(deltas_df: DataFrame, batch_id: int) -> None:
        batch_sums_df = deltas_df.groupBy("label", "exponent").agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(cast(units AS decimal(38, 0))) AS units"),
        )
        running_sums_df = update_running_sums(
            store, PLATFORM_EFFECTS, batch_sums_df, ["label", "exponent"], batch_id
        )
        platform_totals_df = running_sums_df.groupBy(F.expr("label AS platform")).agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(double(units) * pow(2, exponent)) AS total"),
        )
        effects_df = fit_effects_from_totals(
            platform_totals_df, "platform", PENALTY
        ).frame
        store.write(
            PLATFORM_EFFECTS,
            effects_df.selectExpr("platform", "n_rows", "mean AS mean_sales", "effect"),
        )

    scrapes_df = stage(feed).select(
        ROW_ID, F.unix_micros("scraped_at"), "scrape_id", "platform", TARGET
    )
    return start(
        compute_amount_deltas(scrapes_df), refit_effects, store, PLATFORM_EFFECTS, every
    )


def count_tiers(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain scrape counts and null counts for scores and year, per UTC day and tier, in ``daily_tier_counts``."""

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(
            utc_date(F.col("scraped_at")).alias("scrape_day"), TIER
        ).agg(
            F.expr("count(*) AS n_scrapes"),
            F.expr("count_if(critic_score IS NULL) AS n_no_critic"),
            F.expr("count_if(user_score IS NULL) AS n_no_user"),
            F.expr("count_if(year_of_release IS NULL) AS n_no_year"),
        )
        store.write(
            TIER_COUNTS,
            update_running_sums(
                store, TIER_COUNTS, counts_df, ["scrape_day", TIER], batch_id
            ),
        )

    scrapes_df = _stage_unique_scrapes(
        feed, "scraped_at", TIER, "critic_score", "user_score", "year_of_release"
    )
    return start(scrapes_df, update_counts, store, TIER_COUNTS, every)


def score_scrapes(
    feed: DataFrame, store: TableStore, model: EffectsModel, every: str | None = None
) -> StreamingQuery:
    """Append each scrape's sales and the model's ``prediction`` to ``feed_scores``."""

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.write_part(
            SCORES,
            batch_id,
            model.predict(batch_df).select("scrape_id", ROW_ID, TARGET, "prediction"),
        )

    return start(
        _stage_unique_scrapes(feed, ROW_ID, TARGET, *model.factor_types),
        score_batch,
        store,
        SCORES,
        every,
    )


def monitor_error(
    feed: DataFrame, store: TableStore, model: EffectsModel, every: str | None = None
) -> StreamingQuery:
    """Maintain the RMSE of the model and its mean baseline over sliding seven-day windows in ``weekly_errors``.

    Squared errors are pre-aggregated per UTC day, so only the daily sums are exploded into windows.
    """

    def update_errors(batch_df: DataFrame, batch_id: int) -> None:
        sales = F.col(TARGET)
        squared_errors_df = (
            model.predict(batch_df)
            .groupBy(utc_date(F.col("scraped_at")).alias("day"))
            .agg(
                F.count("*").alias("n_scrapes"),
                F.sum((sales - F.col("prediction")) ** 2).alias("model_squares"),
                F.sum((sales - model.mean_column()) ** 2).alias("baseline_squares"),
            )
        )
        store.write(
            ERRORS,
            _aggregate_window_errors(
                update_running_sums(store, ERRORS, squared_errors_df, ["day"], batch_id)
            ),
        )

    scrapes_df = _stage_unique_scrapes(
        filter_with_sales(feed), "scraped_at", TARGET, *model.factor_types
    )
    return start(scrapes_df, update_errors, store, ERRORS, every)


def _aggregate_window_errors(daily_df: DataFrame) -> DataFrame:
    window_starts = F.sequence(F.date_sub("day", ERROR_WINDOW_DAYS - 1), "day")
    rmse_exprs = (
        F.expr(f"sqrt(sum({prefix}_squares) / sum(n_scrapes)) AS {prefix}_rmse")
        for prefix in ("model", "baseline")
    )
    by_window = daily_df.withColumn("window_start", F.explode(window_starts)).groupBy(
        "window_start"
    )
    return by_window.agg(F.sum("n_scrapes").alias("n_scrapes"), *rmse_exprs)


def _stage_unique_scrapes(feed: DataFrame, *columns: str) -> DataFrame:
    """Stage the named scrapes, select ``scrape_id`` and ``columns``, and deduplicate by ``scrape_id``."""
    return deduplicate_stream(stage(feed).select("scrape_id", *columns), "scrape_id")
