"""Ridge regression baseline: a linear price model on standardized numeric and one-hot encoded categorical features.

Fitting solves the normal equations, which gives the exact minimiser without iterating over the rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.errors import MissingInputError
from valuewatch.functions.homes import MODEL_FEATURES, TARGET, FeatureColumns
from valuewatch.models.encoding import Scale, attach_levels, read_levels
from valuewatch.models.normal_equations import INTERCEPT, SufficientStatistics
from valuewatch.operators.execution import Materialized, measure
from valuewatch.operators.linear_system import solve
from valuewatch.sources import storage

ALPHA = 2.0


@dataclass(frozen=True)
class RidgeModel:
    """Least-squares regression with an L2 penalty of strength `alpha`. The intercept is not penalised."""

    tag: ClassVar[str] = "ridge"

    categorical: tuple[str, ...]
    scales: dict[str, Scale]
    dense_weights: dict[str, float]
    weights: Materialized
    alpha: float
    n_train: int

    @property
    def parameters(self) -> dict[str, Any]:
        return {"alpha": self.alpha}

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: FeatureColumns = MODEL_FEATURES,
        alpha: float = ALPHA,
    ) -> RidgeModel:
        """Fit on rows with a non-null target and numeric features. Raises `MissingInputError` on empty input."""
        return cls.from_sums(SufficientStatistics.of(train_df, features), alpha)

    @classmethod
    def from_sums(cls, stats: SufficientStatistics, alpha: float = ALPHA) -> RidgeModel:
        """Fit from precomputed sufficient statistics.

        The statistics use unscaled features, whose weights are the standardized weights divided by the standard
        deviation. Each weight is therefore penalised by `alpha` times its feature's variance, then rescaled.
        """
        if not stats.n_rows:
            raise MissingInputError("There is no complete row to train on.")
        scales = {name: stats.scale(name) for name in stats.features.numeric}
        term, weight = F.col("term"), F.col("weight")
        penalties = {INTERCEPT: 0.0} | {
            name: alpha * scale.deviation**2 for name, scale in scales.items()
        }
        penalty = F.when(
            term == F.col("other"), _lookup_by_term(penalties, F.lit(alpha))
        ).otherwise(0.0)
        solution = solve(
            stats.equations().withColumn("value", F.col("value") + penalty)
        )
        materialized = measure(
            solution,
            **{name: F.max(F.when(term == name, weight)) for name in penalties},
        )

        unscaled_weights = materialized.metrics
        intercept_shift = sum(
            unscaled_weights[name] * (scale.mean - stats.centres[name])
            for name, scale in scales.items()
        )
        dense_weights = {
            INTERCEPT: unscaled_weights[INTERCEPT]
            + stats.centres[TARGET]
            + intercept_shift
        }
        dense_weights |= {
            name: unscaled_weights[name] * scale.deviation
            for name, scale in scales.items()
        }
        weights = materialized.narrowed(
            lambda df: df.withColumn("weight", _lookup_by_term(dense_weights, weight))
        )
        return cls(
            stats.features.categorical,
            scales,
            dense_weights,
            weights,
            alpha,
            stats.n_rows,
        )

    def predict(
        self, df: DataFrame, prediction_col: str = "prediction_yen"
    ) -> DataFrame:
        """Add the predicted price. Unseen category levels contribute zero; a null numeric feature gives null."""
        weight_cols = [f"{feature}_weight" for feature in self.categorical]
        numeric_terms = [
            scale.standardize(F.col(name)) * self.dense_weights[name]
            for name, scale in self.scales.items()
        ]
        prediction = sum(
            [*numeric_terms, *map(F.zeroifnull, weight_cols)],
            F.lit(self.dense_weights[INTERCEPT]),
        )
        weighted_df = attach_levels(df, self.weights, self.categorical, "weight")
        return weighted_df.withColumn(prediction_col, prediction).drop(*weight_cols)

    def terms(self) -> DataFrame:
        """Return each `term` with its `weight` in yen. A feature's null level is labelled `feature=`."""
        term = F.col("term")
        label = F.when(
            term.isin(*self.categorical), F.concat(term, F.lit("="))
        ).otherwise(term)
        return self.weights.rows.withColumn("term", label)

    def importances(self) -> DataFrame:
        """Return each `term` except the intercept, with its absolute weight as `importance`."""
        return (
            self.terms()
            .where(F.col("term") != INTERCEPT)
            .select("term", F.abs("weight").alias("importance"))
        )

    def save(self, folder: str) -> None:
        """Save the model and its feature encoding to a new folder."""
        self.weights.rows.write.parquet(f"{folder}/weights.parquet")
        metadata = {
            "categorical": self.categorical,
            "scales": {name: scale._asdict() for name, scale in self.scales.items()},
            "dense_weights": self.dense_weights,
            "alpha": self.alpha,
            "n_train": self.n_train,
        }
        storage.write_json(
            self.weights.rows.sparkSession, f"{folder}/model.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RidgeModel:
        """Load a model written by `save`."""
        metadata = storage.require_json(spark, f"{folder}/model.json")
        return cls(
            categorical=tuple(metadata["categorical"]),
            scales={name: Scale(**scale) for name, scale in metadata["scales"].items()},
            dense_weights=metadata["dense_weights"],
            weights=read_levels(spark, f"{folder}/weights.parquet", "weight double"),
            alpha=metadata["alpha"],
            n_train=metadata["n_train"],
        )


def _lookup_by_term(values: dict[str, float], default: Column) -> Column:
    return F.coalesce(
        *(F.when(F.col("term") == term, value) for term, value in values.items()),
        default,
    )
