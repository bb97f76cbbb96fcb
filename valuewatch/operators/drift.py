"""Feature drift: how far the distribution of each feature has moved from a baseline.

All operations use *bucket counts*: rows of `feature`, `bucket` and `n`, computed for all features in a single scan.
A numeric value's bucket is its bin, or `OUTSIDE` beyond the baseline's edges; a categorical value is its own bucket;
a missing value has a null bucket. Counts are additive across batches.

Numeric features are compared by the population stability index (PSI) and categorical features by the Jensen-Shannon
distance (JSD).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuewatch.functions.histograms import bin_edges, bin_number, edges_literal
from valuewatch.functions.homes import (
    REQUEST_FEATURES,
    FeatureColumns,
    derived_features,
)
from valuewatch.functions.labels import ALERT, Thresholds, classify_severity
from valuewatch.operators.execution import Materialized, measure, run_together
from valuewatch.operators.histogram import column_ranges
from valuewatch.operators.joins import skew_aware_join, with_group_totals
from valuewatch.sources.tables import literal_table

BINS = 20
EPSILON = 1e-12
OUTSIDE = "outside"
NUMERIC, CATEGORICAL = "numeric", "categorical"
PSI_LIMITS = Thresholds(warn=0.1, alert=0.25)
JSD_LIMITS = Thresholds(warn=0.15, alert=0.3)
SCORE_COLUMNS = ("feature", "feature_type", "metric", "value", "status")


def count_buckets(
    df: DataFrame,
    features: FeatureColumns,
    edges: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the bucket counts of `df` per group of `by`, given an array of bin edges for each numeric feature."""

    def bucketize(name: str) -> Column:
        value = F.col(name)
        label = F.coalesce(
            bin_number(value, edges[name]).cast("string"), F.lit(OUTSIDE)
        )
        return F.when(value.isNotNull(), label)

    buckets = df.select(
        *by,
        F.array(*features.categorical, *map(bucketize, features.numeric)).alias(
            "buckets"
        ),
    )
    long_form = buckets.select(
        *by, F.posexplode_outer("buckets").alias("position", "bucket")
    )
    counts = long_form.groupBy(*by, "position", "bucket").agg(F.count("*").alias("n"))
    return counts.select(
        *by,
        F.lit(list(features.names))[F.col("position")].alias("feature"),
        "bucket",
        "n",
    )


@dataclass(frozen=True)
class Baseline:
    """The reference bin edges and bucket counts that recent data is compared against."""

    features: FeatureColumns
    edges: dict[str, list[float]]
    bucket_counts: DataFrame

    @classmethod
    def learn(
        cls, df: DataFrame, features: FeatureColumns = REQUEST_FEATURES
    ) -> Baseline:
        """Fit a baseline to `df`, with bins that span the range of each numeric feature."""
        df = _with_derived_features(df, features)
        edges = {
            name: bin_edges(low, high, BINS)
            for name, (low, high) in column_ranges(df, features.numeric).items()
        }
        return cls(
            features, edges, count_buckets(df, features, _edges_to_arrays(edges))
        )

    @cached_property
    def counts(self) -> Materialized:
        """The bucket counts, materialized on first access."""
        return measure(self.bucket_counts)

    def count(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute the bucket counts of `df` using this baseline's bins."""
        return count_buckets(
            _with_derived_features(df, self.features),
            self.features,
            _edges_to_arrays(self.edges),
            by,
        )

    def compare(
        self, df: DataFrame, by: Sequence[str] = (), epsilon: float = EPSILON
    ) -> DataFrame:
        """Compute `drift_scores` per group of `by`. Without grouping, every feature is scored even if `df` is empty."""
        spark = df.sparkSession
        baseline, recent = run_together(
            spark, lambda: self.counts, lambda: measure(self.count(df, by))
        )
        if not by and not recent.n_rows:
            zero_counts = [(name, None, 0) for name in self.features.names]
            recent = measure(
                literal_table(
                    spark, zero_counts, "feature string, bucket string, n bigint"
                )
            )
        return drift_scores(baseline, recent, self.features, by, epsilon)

    def bins(self) -> DataFrame:
        """Return one row per bin of each numeric feature: `feature`, `bucket`, `lower_edge` and `upper_edge`."""
        rows = [
            (name, str(number), lower, upper)
            for name, edges in self.edges.items()
            for number, (lower, upper) in enumerate(zip(edges, edges[1:]), start=1)
        ]
        schema = "feature string, bucket string, lower_edge double, upper_edge double"
        return literal_table(self.bucket_counts.sparkSession, rows, schema)

    def profile(self) -> DataFrame:
        """Return one row per category and bin, including empty bins, with its count and share of the feature total."""
        shares = _with_shares(self.counts, self.features, ["feature"]).rows.where(
            "is_counted"
        )
        return shares.join(self.bins(), ["feature", "bucket"], "full").select(
            "feature",
            "bucket",
            _by_feature_type(self.features, NUMERIC, CATEGORICAL).alias("feature_type"),
            "lower_edge",
            "upper_edge",
            F.zeroifnull("n").alias("n"),
            F.zeroifnull("share").alias("share"),
        )

    def side_by_side(self, df: DataFrame) -> DataFrame:
        """Return `n_baseline`, `n_recent` and their shares for each bin or category found in the baseline or `df`."""
        combined_counts = self.bucket_counts.selectExpr(
            "feature", "bucket", "n AS n_baseline", "0L AS n_recent"
        ).union(self.count(df).selectExpr("feature", "bucket", "0L", "n"))
        sums = [F.sum(name).alias(name) for name in ("n_baseline", "n_recent")]
        aligned = measure(
            combined_counts.where(_is_scored_bucket(self.features))
            .groupBy("feature", "bucket")
            .agg(*sums)
        )
        totals = {
            "baseline_total": F.sum("n_baseline"),
            "recent_total": F.sum("n_recent"),
        }
        return with_group_totals(aligned, ["feature"], **totals).rows.select(
            *aligned.rows.columns,
            _share("n_baseline", "baseline_total").alias("baseline_share"),
            _share("n_recent", "recent_total").alias("recent_share"),
        )


def _edges_to_arrays(edges: Mapping[str, list[float]]) -> dict[str, Column]:
    return {name: edges_literal(values) for name, values in edges.items()}


def _with_derived_features(df: DataFrame, features: FeatureColumns) -> DataFrame:
    """Add the features that are missing from `df` but can be derived from its columns."""
    missing_features = set(features.names) - set(df.columns)
    return df.withColumns(
        {
            name: value
            for name, value in derived_features().items()
            if name in missing_features
        }
    )


def psi_term(
    baseline_share: Column, recent_share: Column, epsilon: float = EPSILON
) -> Column:
    """Return one bin's contribution to the population stability index. Shares are clipped to at least `epsilon`."""
    p, q = (
        F.greatest(share, F.lit(epsilon)) for share in (baseline_share, recent_share)
    )
    return (q - p) * F.log(q / p)


def _jensen_shannon_term(
    baseline_share: Column, recent_share: Column, epsilon: float
) -> Column:
    p = baseline_share + epsilon
    q = recent_share + epsilon
    relative_diff = (p - q) / (p + q)
    return (p * F.log1p(relative_diff) + q * F.log1p(-relative_diff)) / 2


def _is_numeric(features: FeatureColumns) -> Column:
    return F.col("feature").isin(*features.numeric)


def _by_feature_type(
    features: FeatureColumns, numeric: Column | str, categorical: Column | str
) -> Column:
    return F.when(_is_numeric(features), numeric).otherwise(categorical)


def _is_scored_bucket(features: FeatureColumns) -> Column:
    return F.col("bucket").isNotNull() & ~(
        _is_numeric(features) & (F.col("bucket") == OUTSIDE)
    )


def _share(count: Column | str, total: str) -> Column:
    return F.zeroifnull(F.try_divide(count, total))


def _with_shares(
    counts: Materialized, features: FeatureColumns, keys: Sequence[str]
) -> Materialized:
    """Add each bucket's `share` of its group, and `even_share`, its share under a uniform distribution."""
    is_counted = _is_scored_bucket(features) & (F.col("n") > 0)
    totals = {
        "total": F.sum(F.when(is_counted, F.col("n"))),
        "n_buckets": F.count(F.when(is_counted, 1)),
    }
    counts_with_totals = with_group_totals(counts, keys, **totals)
    shares = {
        "is_counted": is_counted,
        "share": _share("n", "total"),
        "even_share": _share(F.lit(1), "n_buckets"),
    }
    return counts_with_totals.widened(counts_with_totals.rows.withColumns(shares))


def drift_scores(
    baseline: Materialized,
    recent: Materialized,
    features: FeatureColumns,
    by: Sequence[str] = (),
    epsilon: float = EPSILON,
) -> DataFrame:
    """Compute the drift score and severity of every group and feature in the bucket counts `recent`.

    The baseline is joined on the columns of `by` that it contains and shared across the rest. Returns `by`,
    `SCORE_COLUMNS`, the value counts `n_baseline` and `n_recent`, and `n_outside`: the number of recent values beyond
    the baseline's edges or absent from its categories. `epsilon` is the smoothing share used for an empty bucket.

    Baseline buckets missing from a group also contribute to its score. Enumerating them for every group would take
    groups times buckets rows. Instead, the sum with all buckets missing is computed once, and each group subtracts
    the terms of the buckets it does contain.
    """
    baseline_keys = [*(name for name in by if name in baseline.rows.columns), "feature"]
    keys = [*by, "feature"]
    shares = _with_shares(baseline, features, baseline_keys).narrowed(
        lambda df: df.where("is_counted")
    )
    baseline_shares = shares.narrowed(
        lambda df: df.select(
            *baseline_keys, "bucket", F.col("share").alias("baseline_share")
        )
    )
    baseline_totals = shares.narrowed(
        lambda df: df.groupBy(*baseline_keys).agg(*_baseline_aggs(features, epsilon))
    )
    buckets = skew_aware_join(
        _with_shares(recent, features, keys).rows,
        baseline_shares,
        [*baseline_keys, "bucket"],
        "left",
    )
    recent_totals = buckets.groupBy(*keys).agg(*_recent_aggs(features, epsilon))
    return _score_and_grade(
        skew_aware_join(recent_totals, baseline_totals, baseline_keys, "left").fillna(
            0
        ),
        features,
        by,
        epsilon,
    )


def _divergence_term(
    features: FeatureColumns,
    baseline_share: Column,
    recent_share: Column,
    epsilon: float,
) -> Column:
    shares = (baseline_share, recent_share)
    return _by_feature_type(
        features, psi_term(*shares, epsilon), _jensen_shannon_term(*shares, epsilon)
    )


def _term_against_uniform(epsilon: float) -> Column:
    """Return a bucket's Jensen-Shannon term against an empty distribution, which smoothing renormalizes to uniform."""
    return _jensen_shannon_term(F.col("share"), F.col("even_share"), epsilon)


def _baseline_aggs(features: FeatureColumns, epsilon: float) -> list[Column]:
    return [
        F.sum("n").alias("n_baseline"),
        F.count("*").alias("baseline_buckets"),
        F.sum(_divergence_term(features, F.col("share"), F.lit(0.0), epsilon)).alias(
            "all_lacking"
        ),
        F.sum(_term_against_uniform(epsilon)).alias("baseline_against_even"),
    ]


def _recent_aggs(features: FeatureColumns, epsilon: float) -> list[Column]:
    baseline_share = F.col("baseline_share")
    is_counted = F.col("is_counted")
    is_outside = _by_feature_type(
        features, F.col("bucket") == OUTSIDE, is_counted & baseline_share.isNull()
    )
    return [
        F.sum(F.when(F.col("bucket").isNotNull(), F.col("n"))).alias("n_recent"),
        F.sum(F.when(is_outside, F.col("n"))).alias("n_outside"),
        F.count_if(is_counted).alias("recent_buckets"),
        F.count(baseline_share).alias("shared_buckets"),
        F.sum(
            F.when(
                baseline_share.isNotNull(),
                _divergence_term(features, baseline_share, F.lit(0.0), epsilon),
            )
        ).alias("not_lacking"),
        F.sum(
            F.when(
                is_counted,
                _divergence_term(
                    features, F.zeroifnull(baseline_share), F.col("share"), epsilon
                ),
            )
        ).alias("present"),
        F.sum(F.when(is_counted, _term_against_uniform(epsilon))).alias(
            "recent_against_even"
        ),
    ]


def _score_and_grade(
    sums: DataFrame, features: FeatureColumns, by: Sequence[str], epsilon: float
) -> DataFrame:
    total = (
        "present + if(shared_buckets < baseline_buckets, all_lacking - not_lacking, 0)"
    )
    psi = F.expr(f"CASE WHEN n_recent > 0 THEN greatest({total}, 0) END")
    divergence = f"""
        CASE WHEN n_baseline = 0 THEN recent_against_even WHEN n_recent = 0 THEN baseline_against_even ELSE {total} END
        / (1 + {epsilon}D * (baseline_buckets + recent_buckets - shared_buckets))"""
    jsd = F.expr(
        f"CASE WHEN n_baseline + n_recent > 0 THEN sqrt(greatest({divergence}, 0)) END"
    )
    value = F.col("value")
    status = _by_feature_type(
        features,
        classify_severity(value, PSI_LIMITS, inclusive=True),
        classify_severity(value, JSD_LIMITS, inclusive=True),
    )
    return sums.withColumn("value", _by_feature_type(features, psi, jsd)).select(
        *by,
        "feature",
        _by_feature_type(features, NUMERIC, CATEGORICAL).alias("feature_type"),
        _by_feature_type(features, "PSI", "JSD").alias("metric"),
        value,
        status.alias("status"),
        "n_baseline",
        "n_recent",
        "n_outside",
    )


def alert_counts(scores: DataFrame) -> dict[str, int]:
    """Count the numeric and the categorical features with ALERT status in a single report."""
    alert_feature_types = [
        row.feature_type
        for row in scores.where(F.col("status") == ALERT)
        .select("feature_type")
        .collect()
    ]
    return {
        f"{feature_type}_alerts": alert_feature_types.count(feature_type)
        for feature_type in (NUMERIC, CATEGORICAL)
    }
