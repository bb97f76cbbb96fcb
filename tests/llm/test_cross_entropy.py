"""Tests for language-model cross-entropy scores against a reference implementation."""

import math
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_dataframe,
    generate_text,
    with_duplicate_and_null_rows,
)
from valuewatch.llm.selection.cross_entropy import cross_entropy_difference
from valuewatch.llm.selection.ngrams import NgramConfig


def compute_reference_losses(texts, target_ids, config):
    words = {doc_id: brute_force.split(text) for doc_id, text in texts.items()}
    word_counts = Counter(word for doc_id in target_ids for word in words[doc_id])
    vocabulary = {
        word for word, count in word_counts.items() if count >= config.min_count
    }
    tokens = {
        key: [
            "end",
            *(word if word in vocabulary else "rare" for word in words[key]),
            "end",
        ]
        for key in words
    }

    def get_ngram(doc_id, position, order):
        return order, *tokens[doc_id][max(position - order + 1, 0) : position + 1]

    orders = range(1, config.order + 1)
    counts_by_doc = {
        key: Counter(
            get_ngram(key, i, n) for i in range(1, len(tokens[key])) for n in range(4)
        )
        for key in texts
    }
    target_counts = Counter()
    background_counts = Counter()
    for doc_id in texts:
        background_counts.update(counts_by_doc[doc_id])
        target_counts.update(counts_by_doc[doc_id] if doc_id in target_ids else ())

    def compute_loss(doc_id, counts, in_training_set, scale):
        def leave_one_out_count(ngram):
            return (
                counts[ngram] - in_training_set * counts_by_doc[doc_id][ngram]
            ) * scale

        bits, vocab_size = 0, len(vocabulary) + 2
        for i in range(1, len(tokens[doc_id])):
            prob = 1 / vocab_size
            for order in orders:
                context = (
                    (1, "end")
                    if i == 1 < order
                    else get_ngram(doc_id, i - 1, order - 1)
                )
                strength = config.prior_strength if order > 1 else vocab_size
                prob = (
                    leave_one_out_count(get_ngram(doc_id, i, order)) + strength * prob
                ) / (leave_one_out_count(context) + strength)
            bits -= math.log2(prob)
        return bits / (len(tokens[doc_id]) - 1)

    scale = target_counts[(0,)] / background_counts[(0,)] or 1
    return {
        key: (
            compute_loss(key, target_counts, key in target_ids, 1),
            compute_loss(key, background_counts, True, scale),
        )
        for key in texts
    }


@pytest.mark.parametrize(
    ("shape", "target_ids"),
    [
        (NgramConfig(), range(0, 43, 2)),
        (NgramConfig(3, 1, 5.0), range(0, 43, 3)),
        (NgramConfig(order=1), ()),
    ],
)
def test_losses_match_reference(spark, shape, target_ids):
    texts = {
        doc_id: generate_text(doc_id % 30, 5 * doc_id, vocabulary=10 + doc_id)
        for doc_id in range(40)
    }
    texts |= {40: None, 41: "W1  w1\nÉ", 42: generate_text(0, 30_000, vocabulary=60)}
    target_df = make_dataframe(
        spark,
        [(doc_id,) for doc_id in (*target_ids, *target_ids, None, 999)],
        "doc_id long",
    )
    result = collect_by_id(
        cross_entropy_difference(
            make_dataframe(spark, with_duplicate_and_null_rows(texts)), target_df, shape
        )
    )
    assert set(result) == set(texts)
    for doc_id, (target_loss, background_loss) in compute_reference_losses(
        texts, target_ids, shape
    ).items():
        actual = [
            result[doc_id][name] for name in ("target_loss", "background_loss", "score")
        ]
        assert actual == pytest.approx(
            [target_loss, background_loss, target_loss - background_loss]
        )


def test_large_vocabulary_includes_every_repeated_word(spark):
    texts = {
        doc_id: " ".join(f"w{doc_id % 7}x{i}" for i in range(20_000))
        for doc_id in range(14)
    }
    texts |= {14: "w0x1 w0x2 once", 15: "w6x7 w6x8 once never"}
    target_df = make_dataframe(
        spark, [(doc_id,) for doc_id in range(15)], "doc_id long"
    )
    result = collect_by_id(
        cross_entropy_difference(make_dataframe(spark, texts), target_df),
        "target_loss",
        "background_loss",
    )
    for doc_id, losses in compute_reference_losses(
        texts, range(15), NgramConfig()
    ).items():
        assert result[doc_id] == pytest.approx(losses)


def test_unlabelled_in_domain_documents_score_lower_than_out_of_domain(
    spark, everything_is_large
):
    texts = {
        doc_id: generate_text(doc_id, 200, vocabulary=80, stem="ab"[doc_id % 2])
        for doc_id in range(200)
    }
    target_df = make_dataframe(
        spark, [(doc_id,) for doc_id in range(0, 100, 2)], "doc_id long"
    )
    scores = collect_by_id(
        cross_entropy_difference(make_dataframe(spark, texts), target_df), "score"
    )
    assert max(scores[doc_id] for doc_id in range(100, 200, 2)) < min(
        scores[doc_id] for doc_id in range(1, 200, 2)
    )
