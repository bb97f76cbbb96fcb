"""Normal equations for a linear price model, built from sufficient statistics instead of a design matrix.

Their size depends on the number of category levels, not on the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from valuewatch.functions.homes import MODEL_FEATURES, TARGET, FeatureColumns
from valuewatch.models.encoding import Scale, level_term
from valuewatch.operators.execution import checkpoint
from valuewatch.sources.tables import literal_table

INTERCEPT = "intercept"


def _product_sum_name(first: str, second: str = INTERCEPT) -> str:
    """Return the column name for the sum of products of two numeric terms. The intercept term is always 1."""
    return "_by_".join(sorted((first, second)))


def _numeric_pairs(features: FeatureColumns) -> list[tuple[str, str]]:
    pairs = combinations_with_replacement((INTERCEPT, *features.numeric, TARGET), 2)
    return [(first, second) for first, second in pairs if first != TARGET]


def compute_centres(
    df: DataFrame, features: FeatureColumns = MODEL_FEATURES
) -> dict[str, float]:
    """Compute the means of the numeric features and the target."""
    mean_exprs = [
        f"zeroifnull(avg({name})) AS {name}" for name in (*features.numeric, TARGET)
    ]
    return df.selectExpr(*mean_exprs).first().asDict()


@dataclass(frozen=True)
class SufficientStatistics:
    """Statistics for a linear fit: sums of pairwise products of numeric terms, grouped by the categorical features.

    Values are centred on `centres` to avoid precision loss when means are large relative to the spread. The sums are
    additive, so `cells` can be reused to fit any number of subsets without rescanning the input.
    """

    features: FeatureColumns
    centres: dict[str, float]
    cells: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: FeatureColumns = MODEL_FEATURES,
        by: Sequence[str] = (),
        centres: dict[str, float] | None = None,
    ) -> SufficientStatistics:
        """Aggregate `df` with `by` as additional grouping keys. The target and numeric features must be non-null."""
        centres = centres or compute_centres(df, features)
        centred = {
            name: f"({name} - double('{centre}'))" for name, centre in centres.items()
        } | {INTERCEPT: "1D"}
        sum_exprs = [
            f"sum({centred[a]} * {centred[b]}) AS {_product_sum_name(a, b)}"
            for a, b in _numeric_pairs(features)
        ]
        min_max_exprs = [
            f"{agg}(double({name})) AS {agg}_{name}"
            for name in features.numeric
            for agg in ("min", "max")
        ]
        stats_df = df.groupBy(*by, *features.categorical).agg(
            *map(F.expr, sum_exprs + min_max_exprs)
        )
        return cls(features, centres, checkpoint(stats_df))

    def where(self, condition: Column | str) -> SufficientStatistics:
        """Filter the statistics to the `by` groups that match `condition`."""
        return replace(self, cells=self.cells.where(condition))

    def plus(self, df: DataFrame) -> SufficientStatistics:
        """Return these statistics merged with those of `df`. The `by` grouping keys are dropped."""
        new_stats_df = SufficientStatistics.of(
            df, self.features, centres=self.centres
        ).cells
        grouped = (
            self.cells.select(new_stats_df.columns)
            .union(new_stats_df)
            .groupBy(*self.features.categorical)
        )
        return replace(self, cells=checkpoint(grouped.agg(*self._added_up())))

    def _added_up(self) -> list[Column]:
        sum_exprs = [
            f"sum({_product_sum_name(a, b)}) AS {_product_sum_name(a, b)}"
            for a, b in _numeric_pairs(self.features)
        ]
        min_max_exprs = [
            f"{agg}({agg}_{name}) AS {agg}_{name}"
            for name in self.features.numeric
            for agg in ("min", "max")
        ]
        return list(map(F.expr, sum_exprs + min_max_exprs))

    @cached_property
    def _totals(self) -> Row:
        return self.cells.agg(*self._added_up()).first()

    @property
    def n_rows(self) -> int:
        return int(self._totals[_product_sum_name(INTERCEPT)] or 0)

    def scale(self, name: str) -> Scale:
        """Return a numeric feature's scale. Constants are detected by min == max, as rounding leaves some variance."""
        if self._totals[f"min_{name}"] == self._totals[f"max_{name}"]:
            return Scale(self._totals[f"min_{name}"], 1.0)
        offset = self._totals[_product_sum_name(name)] / self.n_rows
        variance = (
            self._totals[_product_sum_name(name, name)] / self.n_rows - offset * offset
        )
        return Scale(
            self.centres[name] + offset, math.sqrt(variance) if variance > 0 else 1.0
        )

    def equations(self) -> DataFrame:
        """Build the normal equations for the centred features and target, in the format `solve` expects."""
        products = [
            (a, b, self._totals[_product_sum_name(a, b)])
            for a, b in _numeric_pairs(self.features)
        ]
        entries_df = literal_table(
            self.cells.sparkSession, products, "term string, other string, value double"
        )
        if self.features.categorical:
            entries_df = entries_df.coalesce(1).union(self._level_entries())
        return entries_df.withColumn("other", F.nullif("other", F.lit(TARGET)))

    def _level_entries(self) -> DataFrame:
        """Return co-occurrence counts for pairs of category levels, and per-level sums of each numeric term."""
        numeric_terms = (INTERCEPT, *self.centres)
        level_terms = (
            level_term(name).alias(name) for name in self.features.categorical
        )
        feature_pairs = combinations_with_replacement(self.features.categorical, 2)
        level_pairs = ", ".join(
            f"struct({a} AS term, {b} AS other)" for a, b in feature_pairs
        )
        marginals_df = (
            self.cells.select(*level_terms, *map(_product_sum_name, numeric_terms))
            .selectExpr(
                f"inline(array({level_pairs}))", *map(_product_sum_name, numeric_terms)
            )
            .groupBy("term", "other")
            .agg(
                *(F.sum(_product_sum_name(name)).alias(name) for name in numeric_terms)
            )
        )
        count_struct = f"struct(other, {INTERCEPT} AS value)"
        sum_structs = ", ".join(
            f"struct('{name}' AS other, {name} AS value)" for name in numeric_terms
        )
        return marginals_df.selectExpr(
            "term",
            f"inline(if(term = other, array({count_struct}, {sum_structs}), array({count_struct})))",
        )
