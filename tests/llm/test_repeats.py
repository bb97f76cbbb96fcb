"""Tests for byte-level substring deduplication and the underlying suffix sort."""

import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    make_dataframe,
    generate_text,
    load_texts,
    with_duplicate_and_null_rows,
)
from valuewatch.llm.dedup.repeats import remove_repeated_substrings
from valuewatch.llm.dedup.suffix_sort import HASH_BASE, Suffixes


# Base 1 reduces the hash to a sum of bytes, which forces frequent collisions.
@pytest.mark.parametrize("base", [HASH_BASE, 1])
@settings(database=None, deadline=None)
@given(st.text("ab\x00", min_size=2, max_size=60), st.integers(1, 20))
def test_suffix_sort_is_correct_with_and_without_hash_collisions(base, text, depth):
    data, starts = text.encode(), np.arange(len(text))
    bounds = [0, len(data) // 2, len(data)]
    suffixes = Suffixes(
        np.frombuffer(data, np.uint8), starts, np.minimum(len(data) - starts, depth)
    )
    order, lcp_lengths = suffixes.sort(np.array(bounds), base)
    for low, high in pairwise(bounds):
        expected = sorted((data[pos : pos + depth], pos) for pos in range(low, high))
        assert order[low:high].tolist() == [pos for _, pos in expected]
        assert lcp_lengths[low:high].tolist() == [
            -1,
            *(len(commonprefix([a, b])) for (a, _), (b, _) in pairwise(expected)),
        ]


def test_removes_duplicates_of_400_bytes_but_not_399(spark):
    first, second, third = (generate_text(seed, 100)[:400] for seed in range(3))
    texts = {
        1: f"<{first}>",
        2: f"(({first}))",
        3: f"<{second[1:]}>",
        4: f"({second[1:]})",
        5: None,
        6: "",
    }
    texts |= {7: third[:200], 8: third[200:], 9: third, 10: "é" * 200, 11: "ü" * 201}
    result = collect_by_id(
        remove_repeated_substrings(make_dataframe(spark, texts)), "n_bytes", "kept"
    )
    deduplicated = {1: b"<>", 2: b"(())", 11: b""}
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert result == {
        doc_id: (len(data), deduplicated.get(doc_id, data))
        for doc_id, data in encoded.items()
    }


def test_matches_brute_force_on_heavily_duplicated_corpus(spark, at_any_size):
    original = generate_text(1, 400)
    passage = generate_text(2, 90)
    line = generate_text(3, 25)
    texts = {
        doc_id: replace_random_words(original, doc_id, doc_id % 7)
        for doc_id in range(60)
    }
    texts |= {
        doc_id: f"{generate_text(doc_id, 70)} {passage[doc_id % 90 * 3 :]} {generate_text(-doc_id, 9)}"
        for doc_id in range(100, 180)
    }
    texts |= {
        doc_id: f"{generate_text(doc_id % 7, 25)}\n{line}\n{generate_text(doc_id % 11, 25)}"
        for doc_id in range(200, 270)
    }
    texts |= {
        300: "a" * 3000,
        301: "abc" * 134,
        302: f"{generate_text(4, 30_000)} {generate_text(4, 100)}",
        303: None,
    }
    result_df = remove_repeated_substrings(
        make_dataframe(spark, with_duplicate_and_null_rows(texts))
    )
    assert collect_by_id(result_df, "spans", "kept") == brute_force.find_repeated_bytes(
        texts, 400
    )


@pytest.mark.parametrize("length", [1, 15])
def test_handles_tied_and_repeated_anchors_from_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randrange(120))) for doc_id in range(60)
    } | {60: "abz"}
    result_df = remove_repeated_substrings(make_dataframe(spark, texts), length)
    assert collect_by_id(result_df, "spans", "kept") == brute_force.find_repeated_bytes(
        texts, length
    )


def test_matches_brute_force_on_sample_dataset(spark, small_dir):
    texts = load_texts(small_dir)
    assert collect_by_id(
        remove_repeated_substrings(make_dataframe(spark, texts)), "spans", "kept"
    ) == brute_force.find_repeated_bytes(texts, 400)
