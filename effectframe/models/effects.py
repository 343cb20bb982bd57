"""Fit, apply, save and load an additive effects model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import create_literal_df, double_sql, quoted
from effectframe.models.solver import check_penalty, fit_grid
from effectframe.models.tally import compute_sufficient_stats
from effectframe.operators.levels import join_level_column
from effectframe.operators.snapshot import Snapshot, create_snapshot
from effectframe.sources.store import TableStore

_EFFECTS_SCHEMA = "factor string, level string, n_rows bigint, effect double"
_SETTINGS_SCHEMA = (
    "target string, factors array<string>, factor_types array<string>, "
    "penalty double, own_penalties map<string, double>"
)


@dataclass(frozen=True)
class EffectsModel:
    """A global mean and a distributed table of effects, one per factor and level.

    ``factor_types`` maps the factors, in fit order, to their Spark types. ``mean`` is ``None`` if
    there were no training rows. ``penalty`` is the default, and ``own_penalties`` overrides it per factor.
    """

    target: str
    factor_types: Mapping[str, str]
    penalty: float
    mean: float | None
    n_rows: int
    effects: Snapshot
    own_penalties: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: str,
        factors: Sequence[str],
        penalty: float,
        own_penalties: Mapping[str, float] | None = None,
    ) -> EffectsModel:
        """Fit the factors in the given order, using the rows with a non-null target."""
        return cls.fit_each(df, [target], factors, penalty, own_penalties)[target]

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        targets: Sequence[str],
        factors: Sequence[str],
        penalty: float,
        own_penalties: Mapping[str, float] | None = None,
    ) -> dict[str, EffectsModel]:
        """Fit one model per target in a single scan."""
        # Sufficient statistics require at least one factor, so the mean-only model uses a constant column.
        stats = (
            compute_sufficient_stats(df, targets, factors)
            if factors
            else compute_sufficient_stats(
                df.selectExpr("*", "0 _all"), targets, ["_all"]
            )
        )
        fitted = fit_grid(stats, [penalty], [factors], own_penalties).effects()
        fitted = create_snapshot(
            fitted.select("target", "factor", "level", "n_rows", "effect"),
            means=F.expr(
                "collect_list(IF(factor IS NULL, struct(target, effect, n_rows), NULL))"
            ),
        )
        factor_types = _get_factor_types(df, factors)
        penalty_overrides = dict(own_penalties or {})
        models = {}
        for target, mean, n_rows in fitted.totals["means"]:
            effects = fitted.frame.filter(
                (F.col("target") == target) & F.col("factor").isNotNull()
            ).drop("target")
            models[target] = cls(
                target,
                factor_types,
                float(penalty),
                mean,
                n_rows,
                fitted.derive(effects),
                penalty_overrides,
            )
        return models

    def mean_column(self) -> Column:
        """Return the mean as a literal column, which is the baseline prediction."""
        return F.lit(self.mean).cast("double")

    def to_frame(self) -> DataFrame:
        """Return the effects, plus a row with factor ``mean`` that holds the global mean."""
        mean_rows = [{"factor": "mean", "n_rows": self.n_rows, "effect": self.mean}]
        effects = self.effects.frame
        return create_literal_df(
            effects.sparkSession, mean_rows, _EFFECTS_SCHEMA
        ).unionByName(effects)

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``<factor>_effect`` for each factor, ``n_unseen`` and the unclipped ``prediction``.

        An unseen level has zero effect and is counted in ``n_unseen``.
        """
        effect_columns = {
            factor: quoted(f"_{factor}_effect") for factor in self.factor_types
        }
        effect_exprs = {
            factor: f"coalesce({name}, 0D)" for factor, name in effect_columns.items()
        }
        return self._with_effects(df).selectExpr(
            *map(quoted, df.columns),
            *(
                f"{effect} AS {quoted(f'{factor}_effect')}"
                for factor, effect in effect_exprs.items()
            ),
            " + ".join(
                ["0", *(f"int({name} IS NULL)" for name in effect_columns.values())]
            )
            + " AS n_unseen",
            " + ".join([double_sql(self.mean), *effect_exprs.values()])
            + " AS prediction",
        )

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add only the prediction, as the column ``name``."""
        return self.explain(df).select(
            *map(quoted, df.columns), F.col("prediction").alias(name)
        )

    def _with_effects(self, df: DataFrame) -> DataFrame:
        actual_types = _get_factor_types(df, list(self.factor_types))
        if actual_types != self.factor_types:
            raise TypeError(
                f"The model was fitted on factors {dict(self.factor_types)}, but the rows have {actual_types}."
            )
        for factor in self.factor_types:
            df = join_level_column(
                df, self.effects, factor, "effect", f"_{factor}_effect"
            )
        return df

    def save(self, store: TableStore, name: str) -> None:
        """Write the output of ``to_frame`` to the table ``name``, with the model ``settings`` on the mean row."""
        settings = {
            "target": self.target,
            "factors": list(self.factor_types),
            "factor_types": list(self.factor_types.values()),
            "penalty": self.penalty,
            "own_penalties": dict(self.own_penalties),
        }
        mean_rows = [
            {
                "factor": "mean",
                "n_rows": self.n_rows,
                "effect": self.mean,
                "settings": settings,
            }
        ]
        metadata_df = create_literal_df(
            store.spark,
            mean_rows,
            f"{_EFFECTS_SCHEMA}, settings struct<{_SETTINGS_SCHEMA}>",
        )
        store.write(
            name, metadata_df.unionByName(self.effects.frame, allowMissingColumns=True)
        )

    @classmethod
    def load(cls, store: TableStore, name: str) -> EffectsModel:
        """Load the latest model saved under ``name``."""
        stored_df = store.read(name)
        metadata = stored_df.filter("settings IS NOT NULL").first()
        effects = stored_df.filter("settings IS NULL").drop("settings")
        settings = metadata.settings
        factor_types = dict(zip(settings.factors, settings.factor_types, strict=True))
        penalty_overrides = settings.asDict().get("own_penalties", {})
        return cls(
            settings.target,
            factor_types,
            settings.penalty,
            metadata.effect,
            metadata.n_rows,
            create_snapshot(effects),
            penalty_overrides,
        )


def _get_factor_types(df: DataFrame, factors: Sequence[str]) -> dict[str, str]:
    return {factor: df.schema[factor].dataType.simpleString() for factor in factors}


def fit_single_factor_effects(
    df: DataFrame, target: str, factor: str, penalty: float
) -> Snapshot:
    """Fit a single-factor model with a direct aggregation and return it as a lookup table keyed by level.

    Each level has its ``n_rows``, the global ``mean``, its unregularised ``mean_residual`` and the
    shrunk ``effect``. Rows with a null target are excluded.
    """
    agg_exprs = (F.expr("count(*) AS n_rows"), F.sum(target).alias("total"))
    return fit_effects_from_totals(
        df.filter(F.col(target).isNotNull()).groupBy(factor).agg(*agg_exprs),
        factor,
        penalty,
    )


def fit_effects_from_totals(
    level_totals: DataFrame, factor: str, penalty: float
) -> Snapshot:
    """Like ``fit_single_factor_effects``, but from each level's pre-aggregated ``n_rows`` and target ``total``."""
    levels = create_snapshot(
        level_totals, mean=F.expr("try_divide(sum(total), sum(n_rows))")
    )
    effects = (
        levels.frame.withColumn("mean", F.lit(levels.totals["mean"]).cast("double"))
        .withColumn("residual", F.expr("total - n_rows * mean"))
        .select(
            factor,
            "n_rows",
            "mean",
            F.expr("residual / n_rows AS mean_residual"),
            F.expr(
                f"residual / (n_rows + {double_sql(check_penalty(penalty))}) AS effect"
            ),
        )
    )
    return levels.derive(effects)
