"""Tests for the toxicity model. The "insults" are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_by_id,
    make_dataframe,
    generate_text,
    with_duplicate_and_null_rows,
)
from valuewatch.llm.filters.noisy_or import SentenceBags, hazard, hazard_to_probability
from valuewatch.llm.filters.sentences import SentenceBatch
from valuewatch.llm.filters.toxicity import ToxicityModel, Training

INSULTS = ("grobnik", "zarf", "wümpel")
LABELS_SCHEMA = "doc_id long, toxic int"


def document(doc_id):
    rng = random.Random(doc_id)
    sentences = [
        generate_text(rng.random(), 8, vocabulary=300)
        for _ in range(rng.randrange(2, 12))
    ]
    if doc_id % 4 == 0:
        sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}"
    return ". ".join(sentences)


@pytest.fixture(scope="module")
def model(spark):
    texts = {doc_id: document(doc_id) for doc_id in range(600)} | {601: None, 602: ""}
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in texts] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    docs_df = make_dataframe(spark, with_duplicate_and_null_rows(texts))
    return ToxicityModel.fit(
        docs_df,
        make_dataframe(spark, labels, LABELS_SCHEMA),
        Training(max_documents=300),
    )


def test_splits_sentences_on_newlines_and_punctuation_followed_by_space():
    sentences = SentenceBatch.split(
        pa.array([b"One 3.5 two. Three!? Four\nfive", b"...", b"", b"six"])
    )
    actual = [
        sentences.words.data[start:end].tobytes()
        for start, end in zip(*sentences.extents(np.arange(5)))
    ]
    assert actual == [
        b"one 3.5 two",
        b"three",
        b"four",
        b"five",
        b"six",
    ] and sentences.texts.tolist() == [0, 0, 0, 0, 3]


def test_noisy_or_gradient_matches_finite_differences():
    bags = SentenceBags(
        *map(
            np.array,
            (
                [0, 1, 1, 0, 2],
                [0, 0, 1, 2, 2],
                [0, 0, 1],
                [1.0, 0.0, 1.0],
                [1.0, 3.0, 1.0],
            ),
        )
    )

    def loss(weights):
        scores = hazard_to_probability(
            hazard(
                np.array([weights[0] + weights[1], weights[1], weights[0] + weights[2]])
            )
        )
        return -np.log(1 - 0.99 * (1 - scores[0]) * (1 - scores[1])) - 3 * np.log(
            0.99 * (1 - scores[2])
        )

    weights = np.array([1.0, 2.5, 3.0])
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(3) * 1e-6
    ]
    assert bags.gradient(weights, 0.01)[0] == pytest.approx(
        numerical_gradient, rel=1e-5
    )


def test_classifies_held_out_documents_and_locates_toxic_sentences(spark, model):
    texts = {doc_id: document(doc_id) for doc_id in range(1000, 1300)}
    for doc_id, row in collect_by_id(model.score(make_dataframe(spark, texts))).items():
        toxic_sentences = [
            sentence
            for sentence in texts[doc_id].split(". ")
            if sentence.endswith(INSULTS)
        ]
        assert (row["score"] >= 0.3) == (doc_id % 4 == 0)
        assert [span["text"] for span in row["offending"]] == toxic_sentences
        assert [
            texts[doc_id].encode()[span["start"] : span["end"]].decode()
            for span in row["offending"]
        ] == toxic_sentences


def test_document_length_does_not_affect_classification(spark, model, out):
    non_toxic_text = "\n".join(
        generate_text(seed, 8, vocabulary=300) for seed in range(30_000)
    )
    texts = {
        1: non_toxic_text,
        2: f"{non_toxic_text} ZARF",
        3: non_toxic_text.replace("\n", " "),
        4: None,
        5: "",
        6: "grobniks",
    }
    docs_df = make_dataframe(spark, with_duplicate_and_null_rows(texts))
    model.save(spark, str(out))
    scores = collect_by_id(ToxicityModel.load(spark, str(out)).score(docs_df), "score")
    assert {
        doc_id for doc_id, score in scores.items() if score != pytest.approx(model.leak)
    } == {2, 6}
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns and scores[2] >= 0.3
    assert collect_by_id(filtered_df, "text") == {
        doc_id: text for doc_id, text in texts.items() if scores[doc_id] < 0.3
    }


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    docs_df = make_dataframe(spark, {1: "zarf", 2: "fine"})
    assert (
        ToxicityModel.fit(docs_df, make_dataframe(spark, labels, LABELS_SCHEMA))
        .drop_toxic(docs_df)
        .count()
        == 2
    )
