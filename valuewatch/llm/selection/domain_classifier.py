"""Multinomial naive Bayes domain classifier, trained and applied in Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuewatch.operators.execution import Materialized, repartition_for_compute, stage
from valuewatch.operators.joins import size_aware_join, skew_aware_join

OTHER = "other"
WORD_BUCKETS = 1 << 16

_POOLED_SHARE = 0.1
# Words are far from independent, so cap a document's effective length at this many words.
_EVIDENCE_WORDS = 8


def _explode_word_buckets(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per word with its hash `bucket`. A text with no words yields one null-bucket row."""
    words = texts.withColumn(
        "word", F.explode_outer(F.regexp_extract_all("text", F.lit(r"\S+"), 0))
    )
    bucket = F.when(
        F.col("word").isNotNull(), F.pmod(F.hash("word"), F.lit(WORD_BUCKETS))
    )
    return words.withColumn("bucket", bucket).drop("text", "word")


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted classifier. In `weights`, `weight_<i>` is log(P(bucket | domains[i]) / P(bucket)) per word bucket."""

    domains: list[str]
    priors: list[float]
    weights: Materialized

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        labelled: DataFrame,
        domains: Sequence[str],
        max_labelled: int,
    ) -> DomainClassifier:
        """Train on at most `max_labelled` rows of `labelled` (`doc_id`, `domain`), sampled by a hash of the id.

        Labels not in `domains` are grouped as `OTHER`, and domains with no examples are dropped. With no examples at
        all, every document is classified as `OTHER`.
        """
        domain = F.when(
            F.col("domain").cast("string").isin(*domains),
            F.col("domain").cast("string"),
        ).otherwise(OTHER)
        labels = labelled.where("domain IS NOT NULL").select(
            F.col("doc_id").cast("long"), domain.alias("domain")
        )
        labels = labels.distinct().join(texts.select("doc_id"), "doc_id", "left_semi")
        sample = stage(
            labels.orderBy(F.xxhash64("doc_id"), "domain").limit(max_labelled)
        )
        n_examples = dict(
            sorted(map(tuple, sample.rows.groupBy("domain").count().collect()))
        ) or {OTHER: 1}

        columns = {f"weight_{i}": name for i, name in enumerate(n_examples)}
        words = _explode_word_buckets(size_aware_join(texts, sample, ["doc_id"])).where(
            "bucket IS NOT NULL"
        )
        count_aggs = (
            F.count_if(F.col("domain") == name).alias(key)
            for key, name in columns.items()
        )
        counts = stage(
            words.groupBy("bucket").agg(*count_aggs),
            **{key: F.zeroifnull(F.sum(key)) for key in columns},
        )
        pooled_prob = sum(map(F.col, columns)) / max(sum(counts.metrics.values()), 1)
        ratios = {
            key: F.col(key) / max(total, 1) / pooled_prob
            for key, total in counts.metrics.items()
        }
        weights = {
            key: F.log((1 - _POOLED_SHARE) * ratio + _POOLED_SHARE)
            for key, ratio in ratios.items()
        }
        priors = [count / sum(n_examples.values()) for count in n_examples.values()]
        return cls(
            list(n_examples),
            priors,
            counts.narrowed(lambda df: df.withColumns(weights)),
        )

    def posteriors(self, texts: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens` (word count) and `posterior`, an array of probabilities in `domains` order."""
        domain_indices = range(len(self.domains))
        evidence_aggs = (
            F.zeroifnull(F.sum(f"weight_{i}")).alias(f"evidence_{i}")
            for i in domain_indices
        )
        word_weights = skew_aware_join(
            _explode_word_buckets(repartition_for_compute(texts)),
            self.weights,
            ["bucket"],
            "left",
        )
        evidence = word_weights.groupBy("doc_id").agg(
            F.count("bucket").alias("n_tokens"), *evidence_aggs
        )
        damping = _EVIDENCE_WORDS / F.greatest("n_tokens", F.lit(_EVIDENCE_WORDS))
        scores = [
            prior * F.exp(damping * F.col(f"evidence_{i}"))
            for i, prior in enumerate(self.priors)
        ]
        total: Column = sum(scores)
        return evidence.select(
            "doc_id",
            "n_tokens",
            F.array(*(score / total for score in scores)).alias("posterior"),
        )
