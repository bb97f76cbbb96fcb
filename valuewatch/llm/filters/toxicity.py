"""Toxicity filtering with multiple-instance learning: learn sentence-level scores from document-level labels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.llm.common.arrays import (
    counts_to_offsets,
    run_start_mask,
    counts_to_row_indices,
    to_list_array,
)
from valuewatch.llm.common.batches import (
    Columns,
    rebatch_by_size,
    map_texts,
    prepare_workers,
    task_memory,
)
from valuewatch.llm.common.documents import (
    select_document_bytes,
    deduplicate_by_doc_id,
    text_or_empty,
)
from valuewatch.llm.filters.noisy_or import SentenceBags, hazard, hazard_to_probability
from valuewatch.llm.filters.sentences import SentenceBatch
from valuewatch.operators.execution import Workspace, repartition_for_compute
from valuewatch.sources import storage
from valuewatch.sources.tables import literal_table

THRESHOLD = 0.3

# G-test critical value: a feature independent of the label exceeds it with a probability of about 1e-4.
_MIN_ASSOCIATION = 15.0
_SCORES_SCHEMA = """doc_id long, score double, n_sentences long,
    offending array<struct<start: long, end: long, score: double, text: string>>"""


@dataclass(frozen=True)
class Training:
    """Training configuration: sample limits, feature limit and L1 penalty.

    For each class, up to `max_documents` distinct texts totalling at most `max_bytes` are sampled by text hash and
    weighted to represent the full class. Only the top `max_features` features by association with toxicity are used.
    """

    max_documents: int = 5_000
    max_bytes: int = 32 << 20
    max_features: int = 20_000
    penalty: float = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model: feature hashes, their weights, and the leak (the score of a document with no known features)."""

    features: list[int]
    weights: list[float]
    leak: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, config: Training = Training()
    ) -> ToxicityModel:
        """Fit a model on the documents labelled in `labels` (`doc_id`, `toxic`).

        Null labels and labels for unknown documents are ignored. A document with conflicting labels is treated as
        toxic. No features are selected unless both classes have examples.
        """
        with Workspace(docs.sparkSession) as workspace:
            examples, sample = _sample_training_examples(
                select_document_bytes(docs), labels, config, workspace
            )
            features = _select_features(
                sample, examples["is_toxic"], config.max_features
            )
            schema = "doc_id long, sentences array<int>, features array<int>"
            occurrences = (
                map_texts(sample, partial(_build_occurrence_columns, features), schema)
                .toArrow()
                .sort_by("doc_id")
            )
        weights, leak = _build_bags(occurrences, examples).fit(
            len(features), config.penalty
        )
        return cls(features[weights > 0].tolist(), weights[weights > 0].tolist(), leak)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by `save`. Raises `MissingInputError` if it does not exist."""
        return cls(**storage.require_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON."""
        storage.write_json(spark, path, vars(self))

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Score the full text of each document and locate its `offending` sentences.

        Returns one row per document: `doc_id`, `score` (0 to 1), `n_sentences` and `offending`. `offending` holds the
        byte range, score and text of each sentence at or above the threshold, or of the highest-scoring sentence if
        only the document score reaches it. Text that is null, empty or has no words has no sentences and gets the leak
        as its score. Empty input returns no rows. See `deduplicate_by_doc_id` for null and duplicate id handling.
        """
        return map_texts(
            repartition_for_compute(select_document_bytes(docs)),
            partial(self._explain, threshold),
            _SCORES_SCHEMA,
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the documents that score below the threshold, preserving all columns. No text is shuffled."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with task_memory():
                for batch in rebatch_by_size(
                    pa.record_batch([texts], ["text"]) for texts in batches
                ):
                    yield pa.array(self._judge(batch["text"])[2])

        prepare_workers(docs.sparkSession)
        return deduplicate_by_doc_id(docs).where(
            F.arrow_udf(score_batches, "double")(text_or_empty().cast("binary"))
            < threshold
        )

    def _judge(self, texts: pa.Array) -> tuple[SentenceBatch, np.ndarray, np.ndarray]:
        """Split and score the texts, returning the sentences, sentence scores and document scores."""
        sentences = SentenceBatch.split(texts)
        sentence_indices, feature_indices = _find_feature_occurrences(
            sentences, self.features
        )
        hazards = hazard(
            np.bincount(
                sentence_indices,
                np.array(self.weights)[feature_indices],
                len(sentences.texts),
            )
        )
        doc_hazards = np.bincount(sentences.texts, hazards, len(texts)) - np.log1p(
            -self.leak
        )
        return (
            sentences,
            hazard_to_probability(hazards),
            hazard_to_probability(doc_hazards),
        )

    def _explain(self, threshold: float, batch: pa.RecordBatch) -> Columns:
        sentences, sentence_scores, doc_scores = self._judge(batch["text"])
        max_scores = np.zeros(len(batch))
        np.maximum.at(max_scores, sentences.texts, sentence_scores)
        cutoffs = np.where(
            (doc_scores >= threshold) & (max_scores > 0),
            np.minimum(max_scores, threshold),
            np.inf,
        )
        offending_indices = np.flatnonzero(sentence_scores >= cutoffs[sentences.texts])
        rows = sentences.texts[offending_indices]
        texts = batch["text"].to_pylist()
        starts, ends = (
            offsets - sentences.words.text_bounds[rows]
            for offsets in sentences.extents(offending_indices)
        )
        snippets = [
            texts[row][start:end].decode(errors="replace")
            for row, start, end in zip(rows, starts, ends)
        ]
        fields = [
            starts,
            ends,
            sentence_scores[offending_indices],
            pa.array(snippets, pa.string()),
        ]
        offending = pa.StructArray.from_arrays(
            fields, ["start", "end", "score", "text"]
        )
        return {
            "doc_id": batch["doc_id"],
            "score": doc_scores,
            "n_sentences": np.bincount(sentences.texts, minlength=len(batch)),
            "offending": to_list_array(
                offending, counts_to_offsets(np.bincount(rows, minlength=len(batch)))
            ),
        }


def _find_feature_occurrences(
    sentences: SentenceBatch, known: list[int] | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and the index into `known` for each occurrence of a known feature."""
    hashes, sentence_indices = sentences.features()
    feature_indices = pd.Index(known, dtype=np.int64).get_indexer(hashes)
    return sentence_indices[feature_indices >= 0], feature_indices[feature_indices >= 0]


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, config: Training, workspace: Workspace
) -> tuple[pd.DataFrame, DataFrame]:
    """Return the sampled examples (label and `importance` weight, sorted by `doc_id`) and their labelled texts."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") > 0).alias("is_toxic"))
        .dropna()
    )
    text_metadata = texts.select(
        "doc_id", F.length("text").alias("n_bytes"), F.xxhash64("text").alias("hash")
    )
    deduplicated = (
        text_metadata.join(doc_labels, "doc_id")
        .groupBy("is_toxic", "hash", "n_bytes")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    class_filters = {"clean": ~F.col("is_toxic"), "toxic": F.col("is_toxic")}
    eligible = deduplicated.where(F.col("n_bytes") <= config.max_bytes)
    eligible = workspace.stage(
        eligible,
        **{name: F.count_if(condition) for name, condition in class_filters.items()},
    )
    class_samples = []
    for name, condition in class_filters.items():
        sample = (
            eligible.rows.where(condition)
            .orderBy("hash", "doc_id")
            .limit(config.max_documents)
        )
        sample = sample.toArrow().to_pandas()
        sample = sample[sample["n_bytes"].cumsum() <= config.max_bytes]
        class_samples.append(
            sample.assign(importance=eligible.metrics[name] / max(len(sample), 1))
        )
    examples = pd.concat(class_samples).sort_values("doc_id")
    label_rows = zip(examples["doc_id"].tolist(), examples["is_toxic"].tolist())
    sampled_labels = literal_table(
        texts.sparkSession, label_rows, "doc_id long, is_toxic boolean"
    )
    return examples, repartition_for_compute(
        workspace.stage(texts.join(F.broadcast(sampled_labels), "doc_id")).rows
    )


def _select_features(
    sample: DataFrame, labels: pd.Series, max_features: int
) -> np.ndarray:
    """Select features with a significantly higher document frequency in toxic examples than in clean ones (G-test)."""

    def count_documents(batch: pa.RecordBatch) -> Columns:
        sentences = SentenceBatch.split(batch["text"])
        hashes, sentence_indices = sentences.features()
        codes, unique_hashes = pd.factorize(hashes)
        codes, rows = np.divmod(
            pd.unique(codes * len(batch) + sentences.texts[sentence_indices]),
            len(batch),
        )
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[rows]
        toxic, clean = (
            np.bincount(codes[mask], minlength=len(unique_hashes))
            for mask in (is_toxic, ~is_toxic)
        )
        return {"feature": unique_hashes, "toxic": toxic, "clean": clean}

    def entropy(*counts: Column) -> Column:
        return -sum(
            F.when(count > 0, count * F.log(count / sum(counts))).otherwise(0.0)
            for count in counts
        )

    counts = map_texts(
        sample, count_documents, "feature long, toxic long, clean long"
    ).groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic, clean = F.col("toxic"), F.col("clean")
    n_toxic = F.lit(int(labels.sum()))
    n_clean = F.lit(int((~labels).sum()))
    g_statistic = 2 * (
        entropy(n_toxic, n_clean)
        - entropy(toxic, clean)
        - entropy(n_toxic - toxic, n_clean - clean)
    )
    significant = counts.where(
        (toxic * n_clean > clean * n_toxic) & (g_statistic >= _MIN_ASSOCIATION)
    )
    return (
        significant.orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


def _build_occurrence_columns(known: np.ndarray, batch: pa.RecordBatch) -> Columns:
    sentences = SentenceBatch.split(batch["text"])
    sentence_indices, feature_indices = _find_feature_occurrences(sentences, known)
    order = np.argsort(sentence_indices, kind="stable")
    offsets = counts_to_offsets(
        np.bincount(sentences.texts[sentence_indices], minlength=len(batch))
    )
    return {
        "doc_id": batch["doc_id"],
        "sentences": to_list_array(sentence_indices[order], offsets),
        "features": to_list_array(feature_indices[order], offsets),
    }


def _build_bags(occurrences: pa.Table, examples: pd.DataFrame) -> SentenceBags:
    sentences, features = (
        occurrences[name].combine_chunks() for name in ("sentences", "features")
    )
    doc_indices = counts_to_row_indices(sentences.value_lengths().to_numpy())
    is_new_sentence = run_start_mask(doc_indices, sentences.flatten().to_numpy())
    sample_weights = examples["importance"] / examples["importance"].min()
    labels = examples["is_toxic"].to_numpy(float)
    return SentenceBags(
        features.flatten().to_numpy(),
        np.cumsum(is_new_sentence) - 1,
        doc_indices[is_new_sentence],
        labels,
        sample_weights.to_numpy(),
    )
