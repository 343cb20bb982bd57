"""Linear challenger models that, unlike the effects models, accept numeric features such as scores and counts.

Categorical columns use smoothed target encoding. This gives one feature per column regardless of
cardinality, and keeps the levels in a distributed table rather than in an in-memory indexer. Fitting
is non-iterative: every model makes a small, fixed number of passes over the training data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import double_sql, quoted
from effectframe.operators.joins import join_lookup
from effectframe.operators.levels import aggregate_levels, join_level_column
from effectframe.operators.snapshot import Snapshot, create_snapshot

# Target encoding smoothing: the row count at which a level's mean and the global mean have equal weight.
LEVEL_PRIOR_ROWS = 20.0

# Classifier scores are discretised into this many bins per class, and each bin's class distribution
# is smoothed towards the class priors with this pseudocount.
BANDS_PER_CLASS = 8
BAND_PRIOR_ROWS = 3.0

# A small ridge penalty keeps the fit well defined when features are constant or collinear.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class FeatureSpec:
    """Model inputs: categorical column names and nullable numeric expressions."""

    categories: Sequence[str]
    numbers: Sequence[Column]


@dataclass(frozen=True)
class _FeatureEncoder:
    """Encodes rows as numeric features, using statistics from the training data only."""

    features: FeatureSpec
    label: str
    levels: Snapshot

    @classmethod
    def fit(
        cls, train_df: DataFrame, label: str, features: FeatureSpec
    ) -> _FeatureEncoder:
        count_and_sum = F.array(F.count(label), F.sum(F.col(label).cast("double")))
        range_exprs = {"low": F.min(label), "high": F.max(label)}
        levels = create_snapshot(
            aggregate_levels(
                train_df,
                features.categories,
                n_rows=F.count("*"),
                sums=count_and_sum,
                **range_exprs,
            ),
            mean=F.expr("try_divide(sum(sums[1]), sum(sums[0]))"),
            label_range=F.expr("array(min(low), max(high))"),
        )
        return cls(features, label, levels)

    def encode(self, df: DataFrame, is_train: bool) -> tuple[DataFrame, list[str]]:
        """Return ``df`` with helper columns added, and a non-null SQL expression for each feature.

        Training rows use leave-one-out encoding, as target leakage would otherwise make rare levels
        look like perfect predictors. The label is not read for other rows.
        """
        excluded_count, excluded_label = (1, quoted(self.label)) if is_train else (0, 0)
        mean = double_sql(self.levels.totals["mean"])
        feature_exprs = []
        for index, category in enumerate(self.features.categories):
            df = join_level_column(
                df, self.levels, category, "sums", f"_sums_{index}", counted=is_train
            )
            count = f"(_sums_{index}[0] - {excluded_count})"
            total = f"(_sums_{index}[1] - {excluded_label})"
            feature_exprs.append(
                f"coalesce(({total} - {count} * {mean}) / ({count} + {LEVEL_PRIOR_ROWS}), 0)"
            )
        # Expand each numeric feature into a missing-value indicator, a linear term and a quadratic term.
        numeric_columns = {
            f"_number_{index}": column.cast("double")
            for index, column in enumerate(self.features.numbers)
        }
        for name in numeric_columns:
            feature_exprs += [
                f"double({name} IS NULL)",
                f"coalesce({name}, 0)",
                f"coalesce({name} * {name}, 0)",
            ]
        return df.withColumns(numeric_columns), feature_exprs


@dataclass(frozen=True)
class Regressor:
    """A least-squares regression model for a numeric label."""

    encoder: _FeatureEncoder
    intercept: float
    weights: Sequence[float]

    @classmethod
    def fit(cls, train_df: DataFrame, label: str, features: FeatureSpec) -> Regressor:
        """Fit on the rows of ``train_df`` with a non-null label. If there are none, the model predicts 0."""
        train_df = train_df.filter(F.col(label).isNotNull())
        encoder = _FeatureEncoder.fit(train_df, label, features)
        encoded_df, feature_exprs = encoder.encode(train_df, is_train=True)
        if encoder.levels.n_rows == 0:
            return cls(encoder, 0.0, [0.0] * len(feature_exprs))
        vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
        examples = encoded_df.select(
            F.col(label).cast("double").alias("label"), vector.alias("features")
        )
        # Solves the same normal equations as LinearRegression, without its extra pass for a training summary.
        glm_model = GeneralizedLinearRegression(
            family="gaussian", regParam=_RIDGE_PENALTY
        ).fit(examples)
        return cls(encoder, glm_model.intercept, list(glm_model.coefficients))

    def predict(self, df: DataFrame, is_train: bool = False) -> DataFrame:
        """Add a ``prediction`` clipped to the training label range. Set ``is_train`` when scoring the training rows."""
        encoded_df, feature_exprs = self.encoder.encode(df, is_train)
        weighted_terms = (
            f"{double_sql(weight)} * {expr}"
            for weight, expr in zip(self.weights, feature_exprs, strict=True)
        )
        score_sql = " + ".join([double_sql(self.intercept), *weighted_terms])
        low, high = map(double_sql, self.encoder.levels.totals["label_range"])
        return encoded_df.select(
            *df.columns,
            F.expr(f"least(greatest({score_sql}, {low}), {high}) AS prediction"),
        )


@dataclass(frozen=True)
class OrdinalClassifier:
    """A classifier for ordered classes, numbered from 1.

    A regressor scores each row on the class scale. Probabilities come from histogram binning: they
    are the smoothed class frequencies of the training rows in the same score bin.
    """

    scorer: Regressor
    bands: Snapshot

    @classmethod
    def fit(
        cls, train_df: DataFrame, label: str, n_classes: int, features: FeatureSpec
    ) -> OrdinalClassifier:
        """Fit on the rows of ``train_df`` with a non-null label."""
        train_df = train_df.filter(F.col(label).isNotNull())
        scorer = Regressor.fit(train_df, label, features)
        classes = range(1, n_classes + 1)
        bin_counts = (
            scorer.predict(train_df, is_train=True)
            .groupBy(_band())
            .agg(
                *(
                    F.count_if(F.col(label) == class_id).alias(f"_n_{class_id}")
                    for class_id in classes
                )
            )
        )
        return cls(
            scorer,
            create_snapshot(
                bin_counts,
                sizes=F.array(*(F.sum(f"_n_{class_id}") for class_id in classes)),
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the class ``probabilities`` and the most likely class as ``prediction``. Ties go to the lowest class."""
        # Add-one smoothing avoids zero probability for classes missing from the training data.
        class_counts = [(count or 0) + 1 for count in self.bands.totals["sizes"]]
        smoothed_counts = [
            f"(coalesce(_n_{class_id}, 0) + {double_sql(BAND_PRIOR_ROWS * count / sum(class_counts))})"
            for class_id, count in enumerate(class_counts, start=1)
        ]
        probabilities_sql = ", ".join(
            f"{count_sql} / ({' + '.join(smoothed_counts)})"
            for count_sql in smoothed_counts
        )
        binned_df = join_lookup(
            self.scorer.predict(df).select(*df.columns, _band()), self.bands, ["_band"]
        )
        return binned_df.select(
            *df.columns, F.expr(f"array({probabilities_sql}) AS probabilities")
        ).withColumn(
            "prediction",
            F.expr("int(array_position(probabilities, array_max(probabilities)))"),
        )


def _band() -> Column:
    return F.floor(F.col("prediction") * BANDS_PER_CLASS).alias("_band")
