"""Tests for resampling domains to target mixture weights."""

from collections import Counter

import pytest

from tests.llm.corpora import (
    collect_by_id,
    make_dataframe,
    generate_text,
    with_duplicate_and_null_rows,
)
from valuewatch.errors import InvalidInputError
from valuewatch.llm.selection.mixing import fit_mixture

LABELS_SCHEMA = "doc_id long, domain string"
DOMAINS = dict(enumerate("a" * 600 + "b" * 300 + "c" * 100))
TEXTS = {
    doc_id: generate_text(doc_id, 40, vocabulary=30, stem=domain)
    for doc_id, domain in DOMAINS.items()
}
TEXTS |= {1000: f"{TEXTS[0]} {TEXTS[600]} " * 20, 1001: None, 1002: ""}
LABEL_ROWS = [
    *list(DOMAINS.items())[::2],
    (0, "a"),
    (1, None),
    (None, "b"),
    (5000, "c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return make_dataframe(spark, with_duplicate_and_null_rows(TEXTS))


@pytest.fixture(scope="module")
def labelled(spark):
    return make_dataframe(spark, LABEL_ROWS, LABELS_SCHEMA)


def test_expected_and_sampled_token_counts_match_weights(docs, labelled, at_any_size):
    mixture = fit_mixture(
        docs, labelled, {"a": 2, "b": 1, "c": 1}, token_budget=40_000, max_labelled=200
    )
    assert mixture.expected == pytest.approx(
        {"a": 20_000, "b": 10_000, "c": 10_000}, rel=0.005
    )
    rates = collect_by_id(mixture.rates)
    assert set(rates) == set(TEXTS) and all(
        rates[doc_id]["domain"] == domain for doc_id, domain in DOMAINS.items()
    )
    for domain, n_tokens in mixture.expected.items():
        contributions = (
            row["rate"] * row["n_tokens"] * dict(row["posterior"])[domain]
            for row in rates.values()
        )
        assert sum(contributions) == pytest.approx(n_tokens)
    assert (
        min(dict(rates[1000]["posterior"])[domain] for domain in "ab") > 0.05
        and rates[1001]["n_tokens"] == 0
    )

    sampled_df = mixture.resample(docs)
    copy_counts = Counter(row.doc_id for row in sampled_df.collect())
    assert sampled_df.columns == docs.columns and copy_counts == +Counter(
        {doc_id: row["n_copies"] for doc_id, row in rates.items()}
    )
    assert sum(
        copy_counts[doc_id] for doc_id, domain in DOMAINS.items() if domain == "c"
    ) * 40 == pytest.approx(10_000, rel=0.1)


def test_without_upsampling_scarcest_domain_limits_budget_and_unlisted_domains_keep_share(
    docs, labelled
):
    mixture = fit_mixture(docs, labelled, {"b": 1, "c": 1, "absent": 5}, max_rate=1.0)
    total_tokens = sum(mixture.expected.values())
    shares = {
        domain: n_tokens / total_tokens for domain, n_tokens in mixture.expected.items()
    }
    assert shares == pytest.approx({"b": 0.2, "c": 0.2, "other": 0.6}, abs=0.02)
    assert mixture.expected["c"] >= 0.94 * mixture.available["c"]
    assert all(0 <= rate <= 1 for rate in collect_by_id(mixture.rates, "rate").values())


def test_infeasible_target_uses_closest_feasible_rates(docs, labelled):
    rates = collect_by_id(
        fit_mixture(
            docs, labelled, {"a": 0, "b": 1, "c": 9}, 100_000, max_rate=2.0
        ).rates,
        "rate",
    )
    assert (rates[0], rates[999]) == (pytest.approx(0, abs=1e-3), 2.0)


def test_keeps_every_document_once_without_labels(spark, docs):
    assert set(
        collect_by_id(
            fit_mixture(docs, make_dataframe(spark, [], LABELS_SCHEMA), {"a": 1}).rates,
            "n_copies",
        ).values()
    ) == {1}


def test_rejects_negative_weight(docs, labelled):
    with pytest.raises(InvalidInputError):
        fit_mixture(docs, labelled, {"a": 2, "b": -1})
