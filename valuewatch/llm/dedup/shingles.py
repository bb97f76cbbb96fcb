"""Word shingle sets for document similarity."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from valuewatch.errors import InvalidInputError
from valuewatch.llm.common.arrays import (
    counts_to_offsets,
    run_start_mask,
    concat_ranges,
    counts_to_row_indices,
)
from valuewatch.llm.common.words import WordBatch, hash_ngrams


def to_exact_threshold(similarity: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so pairs exactly at the threshold are not lost to rounding."""
    if not 0 < similarity <= 1:
        raise InvalidInputError(
            f"A similarity must be above 0 and at most 1, not {similarity}."
        )
    return Fraction(similarity).limit_denominator(10_000)


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets into it.

    A text with fewer than `shingle_words` words produces a single shingle, and a text with no words produces none.
    """
    words = WordBatch.split(texts)
    n_words = np.diff(words.bounds)
    padded_bounds = counts_to_offsets(n_words + shingle_words - 1)
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], n_words)] = words.hashes()
    counts = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    shingles = hash_ngrams(padded, shingle_words)[
        concat_ranges(padded_bounds[:-1], counts)
    ]

    bounds = counts_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles, counts_to_row_indices(counts))
    return shingles[is_first], counts_to_offsets(is_first)[bounds]
