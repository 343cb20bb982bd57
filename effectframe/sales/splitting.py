"""Stratified train/test splitting of listings."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from effectframe.operators.split import StratifiedSplit, plan_split
from effectframe.sales.staging import ROW_ID, TARGET

IS_TEST = "is_test"


@dataclass(frozen=True)
class SplitRule:
    """The fraction of each sales quartile assigned to the test set, and the sampling seed."""

    test_share: Fraction
    seed: int

    def plan(self, staged_df: DataFrame) -> StratifiedSplit:
        """Compute the stratified split of the staged listings for this configuration."""
        return plan_split(staged_df, TARGET, ROW_ID, self.test_share, [self.seed])


STANDARD_SPLIT = SplitRule(test_share=Fraction(1, 5), seed=1)


def split_listings(
    staged_df: DataFrame, config: SplitRule = STANDARD_SPLIT
) -> DataFrame:
    """Return the staged listings with non-null sales, adding ``is_test`` from the stratified split."""
    is_test = config.plan(staged_df).is_test(config.seed)
    return staged_df.filter(f"{TARGET} IS NOT NULL").withColumn(IS_TEST, is_test)


def filter_train(split_df: DataFrame) -> DataFrame:
    """Return the training rows and drop the ``is_test`` column."""
    return split_df.filter(f"NOT {IS_TEST}").drop(IS_TEST)


def filter_test(split_df: DataFrame) -> DataFrame:
    """Return the test rows and drop the ``is_test`` column."""
    return split_df.filter(IS_TEST).drop(IS_TEST)
