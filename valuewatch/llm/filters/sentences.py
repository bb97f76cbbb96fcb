"""Sentence segmentation and word feature extraction for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from valuewatch.llm.common.arrays import GOLDEN_GAMMA, positions_to_row_indices
from valuewatch.llm.common.words import ALPHANUMERIC, WordBatch, hash_ranges

STEM_BYTES = 5


@dataclass(frozen=True)
class SentenceBatch:
    """A batch of sentences. `bounds` holds each sentence's first word index, and `texts` its source text index."""

    words: WordBatch
    bounds: np.ndarray
    texts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> SentenceBatch:
        """Split texts at line breaks and at `.`, `!` or `?` before whitespace. Every sentence has at least one word."""
        words = WordBatch.split(texts, ALPHANUMERIC)
        data = words.data
        is_end = data == ord("\n")
        is_end[:-1] |= ((data == ord(".")) | (data == ord("!")) | (data == ord("?")))[
            :-1
        ] & (data[1:] <= ord(" "))
        is_first_word = np.zeros(len(words.starts) + 1, bool)
        is_first_word[np.searchsorted(words.starts, np.flatnonzero(is_end))] = (
            is_first_word[words.bounds]
        ) = True
        bounds = np.flatnonzero(is_first_word)
        return cls(words, bounds, positions_to_row_indices(words.bounds, bounds[:-1]))

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of words and stems (fixed-length prefixes shared by inflections), with their sentence indices."""
        words = self.words
        sentence_indices = np.repeat(np.arange(len(self.texts)), np.diff(self.bounds))
        has_stem = words.ends - words.starts >= STEM_BYTES
        stem_hashes = (
            hash_ranges(
                words.data, words.starts[has_stem], np.full(has_stem.sum(), STEM_BYTES)
            )
            + GOLDEN_GAMMA
        )
        return np.append(words.hashes(), stem_hashes).view(np.int64), np.append(
            sentence_indices, sentence_indices[has_stem]
        )

    def extents(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets in the batch of the given sentences, from first word to last."""
        return (
            self.words.starts[self.bounds[indices]],
            self.words.ends[self.bounds[indices + 1] - 1],
        )
