"""Tests for looking up passages by their rarest shingles."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from valuewatch.llm.common.arrays import mix64
from valuewatch.llm.dedup.passage_index import find_candidate_pairs

SHINGLE_ROWS_STRATEGY = st.lists(
    st.lists(st.integers(0, 9), min_size=6, max_size=6), min_size=1, max_size=12
)


def collect_candidate_pairs(passages, windows, widths, max_widths):
    hashes = (mix64(np.array(rows, np.uint64)) for rows in (passages, windows))
    return [
        pair
        for batch in find_candidate_pairs(
            *hashes, np.array(widths), np.array(max_widths)
        )
        for pair in zip(*batch)
    ]


@settings(database=None, deadline=None)
@given(
    SHINGLE_ROWS_STRATEGY,
    SHINGLE_ROWS_STRATEGY,
    st.lists(st.integers(4, 8), min_size=12, max_size=12),
)
def test_returns_every_qualifying_pair_exactly_once(passages, windows, widths):
    max_widths = [7, 6, 4]
    pairs = collect_candidate_pairs(
        passages, windows, widths[: len(windows)], max_widths
    )
    assert len(pairs) == len(set(pairs))
    for left, passage in enumerate(passages):
        for right, window in enumerate(windows):
            n_missing = sum(shingle not in window for shingle in passage)
            assert (
                (left, right) in pairs
                or n_missing >= len(max_widths)
                or widths[right] > max_widths[n_missing]
            )


def test_windows_sharing_only_frequent_shingles_are_not_paired():
    rows = [[0, 1, 2, 3, 10 + 2 * i, 11 + 2 * i] for i in range(20_000)]
    assert collect_candidate_pairs(rows, rows, [6] * len(rows), [7, 6, 4]) == [
        (i, i) for i in range(len(rows))
    ]
