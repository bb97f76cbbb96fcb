"""Resample a corpus to target domain weights using soft domain membership. Implemented entirely in Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuewatch.errors import InvalidInputError
from valuewatch.llm.common.documents import (
    select_document_texts,
    qualified_columns,
    deduplicate_by_doc_id,
)
from valuewatch.llm.selection.domain_classifier import DomainClassifier
from valuewatch.operators.execution import Workspace, stage
from valuewatch.operators.joins import size_aware_join

TOLERANCE = 1e-3
MAX_STEPS = 200

_STEPS_PER_TABLE = 10
_HEADROOM = 0.95


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture, with token counts per domain: corpus (`available`), target (`wanted`) and fitted (`expected`).

    `rates` has one row per document: `doc_id`, `n_tokens`, `domain` (the most probable), `posterior` (by domain),
    `rate` (expected number of copies) and `n_copies` (the rate, stochastically rounded using a hash of the id).
    """

    rates: DataFrame
    available: dict[str, float]
    wanted: dict[str, float]
    expected: dict[str, float]

    def resample(self, docs: DataFrame) -> DataFrame:
        """Repeat each document `n_copies` times, preserving all columns."""
        copies = self.rates.select(
            F.explode(F.array_repeat("doc_id", F.col("n_copies"))).alias("doc_id")
        )
        sampled = size_aware_join(
            deduplicate_by_doc_id(docs), stage(copies), ["doc_id"]
        )
        columns_by_name = dict(zip(sampled.columns, qualified_columns(sampled)))
        return sampled.select(*(columns_by_name[name] for name in docs.columns))


def fit_mixture(
    docs: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = 4.0,
    max_labelled: int = 10_000,
    seed: int = 0,
) -> Mixture:
    """Fit per-document sampling rates in [0, `max_rate`] so that expected tokens per domain match `weights`.

    A classifier trained on at most `max_labelled` rows of `labelled` (`doc_id`, `domain`) allocates each document's
    tokens (words) across domains. Projected gradient descent then minimises the squared error between expected and
    target totals, with one aggregation over all documents per step. The budget defaults to the corpus size, reduced if
    `max_rate` would prevent a domain from reaching its weight. An infeasible target yields the closest fit.

    Weights are relative. Unweighted domains are grouped as `other`, which keeps its share of the corpus unless it is
    given a weight. Domains with no labelled documents are dropped, so with no labels all rates are equal. Null and
    empty texts have zero tokens and a posterior equal to the prior. Null labels are ignored. Empty input returns no
    rates; see `deduplicate_by_doc_id` for how missing and duplicate ids are handled.
    """
    if (
        max_rate <= 0
        or min(weights.values(), default=0) < 0
        or not any(weights.values())
    ):
        raise InvalidInputError(
            "The greatest rate and some weight must be positive, and no weight negative."
        )
    texts = select_document_texts(docs)
    classifier = DomainClassifier.fit(texts, labelled, list(weights), max_labelled)
    domains = classifier.domains
    with Workspace(docs.sparkSession) as workspace:
        posteriors = workspace.stage(classifier.posteriors(texts)).rows
        available = _expected_tokens(posteriors, F.lit(1.0), domains)
        target = _target_tokens(available, weights, token_budget, max_rate)
        fitted, expected = _fit_rates(
            posteriors, available, target, max_rate, workspace
        )

        domain_names = F.array(*map(F.lit, domains))
        top_domain = F.element_at(
            domain_names,
            F.array_position("posterior", F.array_max("posterior")).cast("int"),
        )
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / 2.0**53
        )
        rates = fitted.select(
            "doc_id",
            "n_tokens",
            top_domain.alias("domain"),
            F.map_from_arrays(domain_names, "posterior").alias("posterior"),
            "rate",
            F.floor(F.col("rate") + uniform_draw).cast("int").alias("n_copies"),
        )
        return Mixture(stage(rates).rows, available, target, expected)


def _expected_tokens(
    posteriors: DataFrame, rate: Column, domains: Sequence[str]
) -> dict[str, float]:
    weighted = posteriors.select(
        (rate * F.col("n_tokens")).alias("tokens"), "posterior"
    )
    totals = (
        F.zeroifnull(F.sum(F.col("tokens") * F.col("posterior")[i]))
        for i in range(len(domains))
    )
    return dict(zip(domains, weighted.agg(*totals).first()))


def _target_tokens(
    available: dict[str, float],
    weights: Mapping[str, float],
    budget: float | None,
    max_rate: float,
) -> dict[str, float]:
    total = sum(available.values())
    if not total:
        return available
    weighted = [
        domain for domain in available if domain in weights and available[domain]
    ]
    shares = {domain: tokens / total for domain, tokens in available.items()}
    share_sum = sum(shares[domain] for domain in weighted)
    weight_sum = sum(weights[domain] for domain in weighted)
    shares |= {
        domain: share_sum * weights[domain] / (weight_sum or 1) for domain in weighted
    }
    if budget is None:
        max_budget = min(
            (
                max_rate * available[domain] / share
                for domain, share in shares.items()
                if share
            ),
            default=0,
        )
        # Leave headroom: at the limit, mixed-domain documents would have to be both at `max_rate` and downsampled.
        budget = (
            total if max_budget >= total * (1 - TOLERANCE) else max_budget * _HEADROOM
        )
    return {domain: budget * share for domain, share in shares.items()}


def _fit_rates(
    posteriors: DataFrame,
    available: dict[str, float],
    target: dict[str, float],
    max_rate: float,
    workspace: Workspace,
) -> tuple[DataFrame, dict[str, float]]:
    """Minimise the sum over domains of (expected - target)^2 / available, starting from uniform rates.

    Dividing each document's gradient by its token count bounds the curvature by 1, so a step size of 1 is always safe.
    Only one value per domain is collected to the driver. Rates remain a column expression, staged every few steps.
    """
    total = sum(available.values())
    domains = list(available)
    rate = F.lit(min(sum(target.values()) / total if total else 1.0, float(max_rate)))
    expected = _expected_tokens(posteriors, rate, domains)
    for step in range(1, MAX_STEPS + 1):
        residuals = [
            (target[domain] - expected[domain]) / (available[domain] or 1)
            for domain in domains
        ]
        if max(map(abs, residuals)) < TOLERANCE:
            break
        update = sum(
            F.col("posterior")[i] * residual for i, residual in enumerate(residuals)
        )
        rate = F.least(F.greatest(rate + update, F.lit(0.0)), F.lit(float(max_rate)))
        if step % _STEPS_PER_TABLE == 0:
            posteriors = workspace.stage(posteriors.withColumn("rate", rate)).rows
            rate = F.col("rate")
        previous, expected = expected, _expected_tokens(posteriors, rate, domains)
        if all(
            abs(expected[domain] - previous[domain])
            <= TOLERANCE / 10 * available[domain]
            for domain in domains
        ):
            break
    return posteriors.withColumn("rate", rate), expected
