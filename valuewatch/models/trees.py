"""Gradient-boosted regression trees for the sale price."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any, ClassVar

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.errors import MissingInputError
from valuewatch.functions.homes import MODEL_FEATURES, TARGET, FeatureColumns
from valuewatch.functions.numbers import finite
from valuewatch.models.boosting import fit_boosted_trees
from valuewatch.models.encoding import attach_levels, explode_levels, read_levels
from valuewatch.models.ensemble import to_ensemble
from valuewatch.models.tree_growth import TreeSettings
from valuewatch.operators.execution import Materialized, measure
from valuewatch.sources import storage
from valuewatch.sources.tables import literal_table

BOOSTING_ROUNDS = TreeSettings().n_rounds
PRIOR_ROWS = 5

# Floating-point sums vary slightly with row order. Round the encodings so that this does not affect splits.
_LEVEL_DIGITS = 9


@dataclass(frozen=True)
class TreeFeatureEncoder:
    """Encodes each feature as a single numeric value, handling missing and unseen values.

    Categories are target-encoded as their mean log price, smoothed towards the global mean with a prior weight of
    `PRIOR_ROWS` rows; unseen ones get the global mean. One split can then separate expensive wards from cheap ones,
    where one-hot encoding would need a split per ward. Missing numeric values are imputed below the training minimum.
    """

    features: FeatureColumns
    fallbacks: dict[str, float]
    levels: Materialized

    @classmethod
    def fit(cls, train_df: DataFrame, features: FeatureColumns) -> TreeFeatureEncoder:
        log_price = F.log(F.greatest(TARGET, F.lit(1.0))).alias("log_price")
        fallback_exprs = (
            (F.zeroifnull(F.min(finite(F.col(name)))) - 1.0).alias(name)
            for name in features.numeric
        )
        global_stats = (
            train_df.agg(
                F.round(F.avg(log_price), _LEVEL_DIGITS).alias("mean"), *fallback_exprs
            )
            .first()
            .asDict()
        )
        global_mean = global_stats.pop("mean")
        if global_mean is None:
            raise MissingInputError("There is no row to train on.")
        smoothed_mean = F.round(
            (F.sum("log_price") + PRIOR_ROWS * global_mean)
            / (F.count("*") + PRIOR_ROWS),
            _LEVEL_DIGITS,
        )
        levels_df = (
            explode_levels(train_df, features.categorical, log_price)
            .groupBy("term")
            .agg(smoothed_mean.alias("value"))
        )
        return cls(
            features,
            dict.fromkeys(features.categorical, global_mean) | global_stats,
            measure(levels_df),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `inputs` feature vector, in the same order as the feature names."""
        feature_cols = {
            name: F.col(f"{name}_value") for name in self.features.categorical
        }
        feature_cols |= {
            name: finite(F.col(name).cast("double")) for name in self.features.numeric
        }
        imputed_cols = {
            f"{name}_value": F.coalesce(value, F.lit(self.fallbacks[name]))
            for name, value in feature_cols.items()
        }
        encoded_df = attach_levels(
            df, self.levels, self.features.categorical, "value"
        ).withColumns(imputed_cols)
        return (
            VectorAssembler(inputCols=list(imputed_cols), outputCol="inputs")
            .transform(encoded_df)
            .drop(*imputed_cols)
        )


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble and its feature encoder. Scores every row, including those with missing or unseen values."""

    tag: ClassVar[str] = "trees"

    inputs: TreeFeatureEncoder
    ensemble: GBTRegressionModel
    settings: TreeSettings

    @property
    def parameters(self) -> dict[str, Any]:
        return asdict(self.settings)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: FeatureColumns = MODEL_FEATURES,
        settings: TreeSettings = TreeSettings(),
    ) -> BoostedTrees:
        """Fit on rows with a non-null target. Raises `MissingInputError` on empty input.

        The fitted model does not depend on the input partitioning or the number of cores.
        """
        encoder = TreeFeatureEncoder.fit(train_df, features)
        columns = vector_to_array(F.col("inputs")).alias("inputs"), F.col(TARGET).cast(
            "double"
        ).alias("target")
        trees, thresholds = fit_boosted_trees(
            encoder.transform(train_df).select(*columns), settings
        )
        return cls(
            encoder, to_ensemble(train_df.sparkSession, trees, thresholds), settings
        )

    def predict(
        self, df: DataFrame, prediction_col: str = "prediction_yen"
    ) -> DataFrame:
        """Add the predicted price."""
        return self.price_inputs(self.inputs.transform(df), prediction_col).drop(
            "inputs"
        )

    def price_inputs(
        self, encoded_df: DataFrame, prediction_col: str = "prediction_yen"
    ) -> DataFrame:
        """Add the predicted price to rows that already have the `inputs` feature vector."""
        return self.ensemble.transform(encoded_df).withColumnRenamed(
            self.ensemble.getPredictionCol(), prediction_col
        )

    def importances(self) -> DataFrame:
        """Return each feature as `term`, with its fraction of the total split gain as `importance`."""
        feature_importances = zip(
            self.inputs.features.names,
            self.ensemble.featureImportances.toArray().tolist(),
        )
        return literal_table(
            self.inputs.levels.rows.sparkSession,
            feature_importances,
            "term string, importance double",
        )

    def save(self, folder: str) -> None:
        """Save the model and its feature encoding to a new folder."""
        self.ensemble.save(f"{folder}/ensemble")
        self.inputs.levels.rows.write.parquet(f"{folder}/levels.parquet")
        metadata = {
            "features": asdict(self.inputs.features),
            "fallbacks": self.inputs.fallbacks,
            "settings": self.parameters,
        }
        storage.write_json(
            self.inputs.levels.rows.sparkSession, f"{folder}/model.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedTrees:
        """Load a model written by `save`."""
        metadata = storage.require_json(spark, f"{folder}/model.json")
        features = FeatureColumns(
            **{kind: tuple(names) for kind, names in metadata["features"].items()}
        )
        levels = read_levels(spark, f"{folder}/levels.parquet", "value double")
        encoder = TreeFeatureEncoder(features, metadata["fallbacks"], levels)
        return cls(
            encoder,
            GBTRegressionModel.load(f"{folder}/ensemble"),
            TreeSettings(**metadata["settings"]),
        )
