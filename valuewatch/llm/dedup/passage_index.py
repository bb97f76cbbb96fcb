"""Find a passage's candidate matches by looking up its rarest shingles in an inverted index, avoiding a full scan.

If a target lacks a passage's `n` rarest shingles, their maximum overlap drops by `n`, so the target must be
correspondingly narrower to meet the similarity threshold. Each passage therefore probes only a few shingles, with a
progressively tighter limit on target width. There are no false negatives; key collisions only add candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from valuewatch.llm.common.arrays import (
    run_start_mask,
    slice_by_size,
    concat_ranges,
    counts_to_row_indices,
)

_MAX_ENTRIES_PER_CHUNK = 1 << 14
_SHINGLES_PER_SLOT = 2
_LOW_32_MASK = (1 << 32) - 1


def find_candidate_pairs(
    passages: np.ndarray,
    targets: np.ndarray,
    target_widths: np.ndarray,
    max_widths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of candidate (passage, target) pairs in chunks.

    `passages` and `targets` hold rows of 64-bit shingles and must be non-empty. A target missing `n` of a passage's
    shingles can match only if `max_widths[n]` exists and its entry in `target_widths` does not exceed that limit.
    """
    width_order = np.argsort(target_widths, kind="stable")
    rarest, positions = _select_rarest_shingles(
        passages, targets.ravel(), len(max_widths)
    )
    index = _deduplicate_sorted(
        _to_index_keys(targets.ravel()[positions])
        | np.argsort(width_order)[positions // targets.shape[1]]
    )
    keys = _to_index_keys(rarest)
    starts = np.searchsorted(index, keys)
    counts = (
        np.searchsorted(
            index,
            keys
            | np.searchsorted(target_widths[width_order], max_widths, side="right"),
        )
        - starts
    )
    totals = counts.sum(axis=1)
    for chunk in slice_by_size(totals, _MAX_ENTRIES_PER_CHUNK):
        entries = index[concat_ranges(starts[chunk].ravel(), counts[chunk].ravel())]
        pairs = _deduplicate_sorted(
            counts_to_row_indices(totals[chunk]) << 32 | entries & _LOW_32_MASK
        )
        yield chunk.start + (pairs >> 32), width_order[pairs & _LOW_32_MASK]


def _select_rarest_shingles(
    passages: np.ndarray, shingles: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's `count` rarest shingles and the positions in `shingles` that may match any of them.

    Frequencies in `shingles` are estimated with a count-min sketch keyed on bits from each half of the hash. A rare
    shingle is overcounted only if both slots collide, and even then no matching pair is missed.
    """
    n_slots = 1 << (len(shingles) // _SHINGLES_PER_SLOT).bit_length()
    low_slots = shingles.view(np.int64) & n_slots - 1
    passage_low_slots = passages.view(np.int64) & n_slots - 1
    high_slots, passage_high_slots = (
        hashes.view(np.int64) >> 32 & n_slots - 1 for hashes in (shingles, passages)
    )
    low_counts = np.bincount(low_slots, minlength=n_slots)[passage_low_slots]
    high_counts = np.bincount(high_slots, minlength=n_slots)[passage_high_slots]
    rarest_indices = np.argsort(np.minimum(low_counts, high_counts), axis=1)[:, :count]
    is_probed = np.zeros(n_slots, bool)
    is_probed[np.take_along_axis(passage_low_slots, rarest_indices, axis=1)] = True
    return np.take_along_axis(passages, rarest_indices, axis=1), np.flatnonzero(
        is_probed[low_slots]
    )


def _to_index_keys(shingles: np.ndarray) -> np.ndarray:
    """Shift the low 32 bits of each hash into the high half of a key, leaving the low half for a row index."""
    return shingles.view(np.int64) << 32


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values, axis=None)
    return values[run_start_mask(values)]
