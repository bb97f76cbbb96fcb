"""Feature encoding: standardization of numeric features and indexing of categorical levels.

Levels are kept in lookup tables and joined to the data, so cardinality is not limited by a single machine's memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.functions.homes import MODEL_FEATURES, FeatureColumns
from valuewatch.functions.numbers import is_finite
from valuewatch.operators.execution import Materialized, measure, measure_stored
from valuewatch.operators.joins import skew_aware_join
from valuewatch.operators.ranking import number_rows
from valuewatch.sources import storage


class Scale(NamedTuple):
    """The mean and population standard deviation of a numeric feature. Constant features use a deviation of 1."""

    mean: float | None
    deviation: float

    def standardize(self, value: Column) -> Column:
        return (value - self.mean) / self.deviation


def _scale_agg(name: str) -> Column:
    """Build an aggregate expression that computes a column's `Scale` fields.

    Constant columns are detected by min and max, because rounding can leave the computed deviation just above zero.
    """
    return F.expr(f"""
        CASE WHEN min({name}) < max({name}) THEN array(avg({name}), stddev_pop({name}))
             ELSE array(double(min({name})), 1D) END AS {name}""")


def is_complete(features: FeatureColumns = MODEL_FEATURES) -> Column:
    """Return a predicate that is true when all of a row's numeric features are finite."""
    return reduce(
        and_, (is_finite(F.col(name)) for name in features.numeric), F.lit(True)
    )


def filter_complete_rows(
    df: DataFrame, features: FeatureColumns = MODEL_FEATURES
) -> DataFrame:
    """Keep the rows that satisfy `is_complete`."""
    return df.where(is_complete(features))


def populated_features(
    train_df: DataFrame, features: FeatureColumns = MODEL_FEATURES
) -> FeatureColumns:
    """Return the features that exist in `train_df` and have at least one non-null value."""
    names = features.among(train_df.columns).names
    counts = train_df.agg(
        F.count(F.lit(1)), *(F.count(name).alias(name) for name in names)
    ).first()
    return features.among([name for name in names if counts[name]])


def level_term(feature: str) -> Column:
    """Build the join key for a level: `feature=value`, or just the feature name for null, which is its own level."""
    return F.concat_ws("=", F.lit(feature), feature)


def term_feature(term: Column | str) -> Column:
    """Extract the feature name from a term."""
    return F.substring_index(term, "=", 1)


def explode_levels(
    df: DataFrame, categorical: Sequence[str], *keep_cols: Column | str
) -> DataFrame:
    """Explode each row into one row per categorical feature, with its level as `term`."""
    return df.select(
        F.explode(F.array(*map(level_term, categorical)).cast("array<string>")).alias(
            "term"
        ),
        *keep_cols,
    )


def attach_levels(
    df: DataFrame, levels: Materialized, categorical: Sequence[str], value_col: str
) -> DataFrame:
    """Left-join `levels` on `term` to add `<feature>_<value_col>` for each feature. Unmatched levels get null."""
    for feature in categorical:
        joined = skew_aware_join(
            df.withColumn("term", level_term(feature)), levels, ["term"], "left"
        )
        df = joined.withColumnRenamed(value_col, f"{feature}_{value_col}").drop("term")
    return df


def read_levels(spark: SparkSession, path: str, value_ddl: str) -> Materialized:
    """Load a saved lookup table with `term` and the column declared by `value_ddl`."""
    return measure_stored(spark.read.schema(f"term string, {value_ddl}").parquet(path))


@dataclass(frozen=True)
class Encoding:
    """Feature encoding for linear models: z-scores for numeric features and an id for each categorical level."""

    categorical: tuple[str, ...]
    scales: dict[str, Scale]
    levels: Materialized

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: FeatureColumns = MODEL_FEATURES
    ) -> Encoding:
        """Fit on `train_df`. Level ids start at 0 and are ordered by feature, then by code point with nulls last."""
        scales = train_df.agg(*map(_scale_agg, features.numeric)).first().asDict()
        terms = explode_levels(train_df, features.categorical).distinct()
        feature_position = F.array_position(
            F.lit(list(features.categorical)), term_feature("term")
        )
        indexed = number_rows(
            terms, [feature_position, ~F.col("term").contains("="), "term"], "id"
        )
        levels = measure(indexed.select("term", F.col("id").cast("int")))
        return cls(
            features.categorical,
            {name: Scale(*scale) for name, scale in scales.items()},
            levels,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Standardize numeric features and add sorted `level_ids` and `n_unseen`, the count of unseen levels."""
        id_cols = [f"{feature}_id" for feature in self.categorical]
        z_scores = {
            name: scale.standardize(F.col(name)) for name, scale in self.scales.items()
        }
        return (
            attach_levels(df, self.levels, self.categorical, "id")
            .withColumns({**z_scores, "level_ids": F.array_compact(F.array(*id_cols))})
            .withColumn("n_unseen", len(id_cols) - F.size("level_ids"))
            .drop(*id_cols)
        )

    def save(self, folder: str) -> None:
        """Save the encoding to `folder`, overwriting any existing one."""
        self.levels.rows.write.parquet(f"{folder}/levels.parquet", mode="overwrite")
        metadata = {
            "categorical": self.categorical,
            "scales": {n: s._asdict() for n, s in self.scales.items()},
        }
        storage.write_json(
            self.levels.rows.sparkSession, f"{folder}/encoding.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Encoding:
        """Load an encoding written by `save`."""
        metadata = storage.require_json(spark, f"{folder}/encoding.json")
        scales = {name: Scale(**scale) for name, scale in metadata["scales"].items()}
        return cls(
            tuple(metadata["categorical"]),
            scales,
            read_levels(spark, f"{folder}/levels.parquet", "id int"),
        )
