"""Stage, split, merge and export the listings table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import quoted
from effectframe.operators.columns import make_unique_name, nullify_non_finite
from effectframe.sales.rescrapes import apply_rescrapes
from effectframe.sales.splitting import IS_TEST, STANDARD_SPLIT, SplitRule
from effectframe.sales.staging import TARGET, stage
from effectframe.sources.csv_files import to_csv_compatible, read_csv, write_csv
from effectframe.sources.store import TableStore
from effectframe.sources.tables import LISTING_COLUMNS, require_columns


def stage_releases(raw_df: DataFrame, output: TableStore) -> DataFrame:
    """Validate the columns of the raw listings, then write and return the ``staged`` table."""
    return output.write("staged", stage(require_columns(raw_df, "game_releases")))


def split_releases(
    staged_df: DataFrame, output: TableStore, split_config: SplitRule = STANDARD_SPLIT
) -> DataFrame:
    """Write the stratified split, and return its train and test rows with ``stratum`` and ``is_test``.

    The ``split`` table holds the staged rows partitioned by ``subset``: ``train``, ``test`` and
    ``set_aside`` (listings without sales). All partitions are written in a single pass, so they always
    come from the same split. ``split_sizes`` holds the row count of each subset.
    """
    split_plan = split_config.plan(staged_df)
    split_df = _write_split(staged_df, split_plan.is_test(split_config.seed), output)
    subset = F.col(split_df.columns[-1])
    return split_df.filter(subset != "set_aside").select(
        *map(quoted, staged_df.columns),
        split_plan.stratum().alias("stratum"),
        (subset == "test").alias(IS_TEST),
    )


def merge_feed(
    raw_df: DataFrame,
    feed_df: DataFrame,
    output: TableStore,
    status_column: str = "status",
) -> DataFrame:
    """Merge the latest scrapes into the raw listings, then write and return the ``merged`` table.

    All columns from both inputs are kept, except an existing ``status_column``, so the result can be merged into again.
    """
    merged_df = apply_rescrapes(
        require_columns(raw_df, "game_releases"),
        require_columns(feed_df, "release_feed"),
        status_column,
    )
    return output.write("merged", merged_df)


def export_table(df: DataFrame, name: str, output: TableStore) -> DataFrame:
    """Write a table as ``<name>_parquet`` and ``<name>_csv``, and return the rows read back from the CSV."""
    exported_df = output.write(
        f"{name}_parquet", nullify_non_finite(df, LISTING_COLUMNS)
    )
    csv_path = output.replace(
        f"{name}_csv", partial(write_csv, exported_df, mode="overwrite")
    )
    return read_csv(output.spark, csv_path, to_csv_compatible(exported_df).schema)


def refresh(
    raw_df: DataFrame,
    feed_df: DataFrame,
    output: TableStore,
    split_config: SplitRule = STANDARD_SPLIT,
) -> DataFrame:
    """Write ``merged``, its ``split`` and the ``listings`` export, and return the Parquet export.

    All columns from both inputs are propagated to each table. The export's last column is ``subset``;
    like ``status``, it gets an underscore added if its name collides with an input column.
    """
    staged_df = stage(
        merge_feed(
            raw_df,
            feed_df,
            output,
            make_unique_name("status", [*raw_df.columns, *feed_df.columns]),
        )
    )
    export_table(
        _write_split(
            staged_df, split_config.plan(staged_df).is_test(split_config.seed), output
        ),
        "listings",
        output,
    )
    return output.read("listings_parquet")


def _write_split(
    staged_df: DataFrame, is_test: Column, output: TableStore
) -> DataFrame:
    partition_column = make_unique_name("subset", staged_df.columns)
    subset = (
        F.when(F.col(TARGET).isNull(), "set_aside")
        .when(is_test, "test")
        .otherwise("train")
    )
    split_df = output.write(
        "split",
        staged_df.withColumn(partition_column, subset),
        partition_by=[partition_column],
    )
    output.write(
        "split_sizes",
        split_df.groupBy(partition_column).agg(F.expr("count(*) AS n_rows")),
    )
    return split_df
