"""Reference implementations for cleaning, splitting and modelling listings in Python and pandas, without Spark or SQL."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from effectframe.sources.tables import table_path

FACTORS = ["platform", "genre", "critic_score", "user_score", "year_of_release"]
PENALTIES = np.arange(41) / 4

_NUMBER = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def is_number(text: str) -> bool:
    return _NUMBER.fullmatch(text) is not None


def number(value: object) -> float:
    """Parse a finite float, returning NaN for null, non-numeric or non-finite values."""
    if value is None or isinstance(value, str) and not is_number(value):
        return math.nan
    return float(value) if math.isfinite(float(value)) else math.nan


def tiers(sales: pd.Series) -> pd.Series:
    return (
        1 + sum(sales >= threshold for threshold in (0.05, 0.1, 0.25, 0.5, 1))
    ).where(sales.notna())


def staged(tables_dir: str, table_name: str) -> pd.DataFrame:
    """Read a table, drop rows with a null name, parse numeric columns and round scores."""
    rows = (
        pd.read_parquet(table_path(tables_dir, table_name))
        .dropna(subset="name")
        .reset_index(drop=True)
    )
    for column in rows.filter(regex="year|sales|score|count"):
        rows[column] = rows[column].map(number)
    return rows.round({"critic_score": 0, "user_score": 0})


def staged_listings(tables_dir: str) -> pd.DataFrame:
    """Return the staged listings with their sales tier and an ``is_test`` flag from the holdout table."""
    rows = staged(tables_dir, "game_releases")
    holdout = pd.read_parquet(table_path(tables_dir, "holdout_rows"))
    return rows.assign(
        sales_rank=tiers(rows.na_sales), is_test=rows.row_id.isin(holdout.row_id)
    )


def sales_history(tables_dir: str) -> pd.DataFrame:
    """Return the staged listings with non-null sales."""
    return (
        staged_listings(tables_dir)
        .dropna(subset="na_sales")
        .astype({"sales_rank": int})
    )


def stratified_split(rows: pd.DataFrame, seed: int = 1) -> pd.DataFrame:
    """Flag the first 20% of each sales quartile, ordered by MD5 hash, as ``is_test``."""
    stratum = np.searchsorted(
        np.unique(rows.na_sales.quantile([0, 0.25, 0.5, 0.75, 1])), rows.na_sales
    ).clip(1)
    hashes = rows.row_id.map(
        lambda row_id: hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest()
    ).groupby(stratum)
    return rows.assign(is_test=hashes.rank() <= np.ceil(hashes.transform("size") / 5))


def compute_residuals(
    rows: pd.DataFrame, factors: Sequence[str] = FACTORS, penalty: float | Mapping = 5
) -> pd.Series:
    """Fit the one-pass model on the training rows and return the sales residuals for all rows."""
    is_train = ~rows.is_test
    residuals = rows.na_sales - rows.na_sales[is_train].mean()
    for factor in factors:
        levels, _ = pd.factorize(rows[factor], use_na_sentinel=False)
        sums = np.bincount(levels, residuals * is_train)
        counts = np.bincount(levels, is_train)
        factor_penalty = penalty[factor] if isinstance(penalty, Mapping) else penalty
        residuals = residuals - (sums / np.maximum(counts + factor_penalty, 1))[levels]
    return residuals


def rmse(errors: pd.Series) -> float | None:
    return float(np.sqrt(np.mean(errors**2))) if len(errors) else None


def train_rmse(
    rows: pd.DataFrame, factors: Sequence[str] = FACTORS, penalty: float = 5
) -> float | None:
    return rmse(compute_residuals(rows, factors, penalty)[~rows.is_test])


def holdout_rmse(
    rows: pd.DataFrame, factors: Sequence[str] = FACTORS, penalty: float = 5
) -> float | None:
    return rmse(compute_residuals(rows, factors, penalty)[rows.is_test])


def tune_penalty(rows: pd.DataFrame, factors: Sequence[str] = FACTORS) -> float:
    """Return the penalty that minimizes training RMSE, choosing the smallest on ties."""
    return float(
        min(
            PENALTIES, key=lambda penalty: round(train_rmse(rows, factors, penalty), 12)
        )
    )
