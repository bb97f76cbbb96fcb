"""N-gram counts and losses for a block of documents under matched target and background language models."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from valuewatch.errors import InvalidInputError
from valuewatch.llm.common.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    run_start_mask,
    mix64,
    counts_to_row_indices,
)

# Sentinels used in place of a word hash for end-of-document and out-of-vocabulary tokens.
SPECIAL_TOKENS = END, UNKNOWN = 0, 1

# The remaining high bits of a key encode the n-gram order.
_HASH_BITS = 62
_MAX_ORDER = 3


@dataclass(frozen=True)
class NgramConfig:
    """Hyperparameters shared by the target and background models.

    The vocabulary contains the words that occur at least `min_count` times in the target; all other words are counted
    and scored as unknown. Each order is smoothed towards the next lower order with a Dirichlet prior of
    `prior_strength` tokens (MacKay and Peto, 1995).
    """

    order: int = 2
    min_count: int = 2
    prior_strength: float = 1000.0

    def __post_init__(self) -> None:
        if not 1 <= self.order <= _MAX_ORDER:
            raise InvalidInputError(f"An n-gram must be 1 to {_MAX_ORDER} tokens.")


@dataclass(frozen=True)
class Block:
    """Documents as a flat array of word hashes. `END` terminates each document and is its first word's context."""

    tokens: np.ndarray
    lengths: np.ndarray
    is_target: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        return counts_to_offsets(self.lengths)

    def keys(self, order: int) -> list[np.ndarray]:
        """Return the hash key of the n-gram ending at each token, for orders 1 to `order`. Higher orders sort last."""
        ngram_hashes = [self.tokens]
        while len(ngram_hashes) < order:
            context = np.roll(ngram_hashes[-1], 1)
            context[self.bounds[:-1]] = END
            ngram_hashes.append(mix64(context * GOLDEN_GAMMA + self.tokens))
        return [ngram_keys(hashes, n) for n, hashes in enumerate(ngram_hashes, 1)]

    def tally(self, order: int) -> np.ndarray:
        """Return a three-row count table: sorted distinct n-gram keys, target counts and overall counts."""
        target_mask = np.repeat(self.is_target, self.lengths)
        count_tables = []
        for keys in self.keys(order):
            unique_keys, overall_counts = np.unique(keys, return_counts=True)
            target_keys, counts = np.unique(keys[target_mask], return_counts=True)
            target_counts = np.zeros_like(unique_keys)
            target_counts[np.searchsorted(unique_keys, target_keys)] = counts
            count_tables.append(
                [unique_keys, target_counts, overall_counts.astype(np.uint64)]
            )
        return np.concatenate(count_tables, axis=1)

    def losses(
        self,
        counts: np.ndarray,
        n_tokens: tuple[int, int],
        n_ids: int,
        config: NgramConfig,
    ) -> np.ndarray:
        """Return each document's loss in bits per token under the target (row 0) and background (row 1) models.

        `counts` holds corpus-wide counts in `tally` order, and `n_tokens` each model's training size. Scoring is
        leave-one-out: a document's own counts are excluded from both, so it gains nothing from being in the training
        data. Background counts are scaled to the target's size so that both models are smoothed equally.
        """
        doc_idx = counts_to_row_indices(self.lengths)
        in_train = np.array([self.is_target, np.ones_like(self.is_target)])
        train_sizes = np.array(n_tokens)[:, None] - in_train * self.lengths
        scales = (1.0, n_tokens[0] / n_tokens[1] if n_tokens[0] else 1.0)
        probs = [1 / n_ids] * 2
        context_counts = [None, None]
        offset = 0
        for order_idx, keys in enumerate(self.keys(config.order)):
            ranks, in_doc_counts = _dense_ranks_and_in_doc_counts(keys, doc_idx)
            strength = config.prior_strength if order_idx else n_ids
            for model, scale in enumerate(scales):
                ngram_count = (
                    counts[model, offset + ranks]
                    - in_doc_counts * in_train[model, doc_idx]
                ) * scale
                context_count = (
                    context_counts[model]
                    if order_idx
                    else train_sizes[model, doc_idx] * scale
                )
                probs[model] = (ngram_count + strength * probs[model]) / (
                    context_count + strength
                )
                end_count = (
                    context_count[self.bounds[:-1]]
                    if order_idx
                    else ngram_count[self.bounds[1:] - 1]
                )
                context_counts[model] = np.roll(ngram_count, 1)
                context_counts[model][self.bounds[:-1]] = end_count
            offset += ranks.max() + 1
        return np.array(
            [
                np.add.reduceat(-np.log2(prob), self.bounds[:-1]) / self.lengths
                for prob in probs
            ]
        )


def ngram_keys(hashes: np.ndarray, order: int) -> np.ndarray:
    """Build aggregation keys from n-gram hashes, encoding the order in the high bits."""
    return hashes & np.uint64((1 << _HASH_BITS) - 1) | np.uint64(
        (order - 1) << _HASH_BITS
    )


def _dense_ranks_and_in_doc_counts(
    keys: np.ndarray, doc_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's zero-based dense rank and its frequency within its own document."""
    sort_idx = np.argsort(keys, kind="stable")
    is_new_key = run_start_mask(keys[sort_idx])
    run_lengths = np.diff(
        np.flatnonzero(is_new_key | run_start_mask(doc_idx[sort_idx])), append=len(keys)
    )
    ranks = np.empty_like(sort_idx)
    in_doc_counts = np.empty_like(sort_idx)
    ranks[sort_idx], in_doc_counts[sort_idx] = np.cumsum(is_new_key) - 1, np.repeat(
        run_lengths, run_lengths
    )
    return ranks, in_doc_counts
