"""Tests for near-duplicate clustering and the LSH forest."""

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    make_dataframe,
    generate_text,
    with_duplicate_and_null_rows,
    words,
)
from valuewatch.errors import InvalidInputError
from valuewatch.llm.dedup.lsh_forest import LSHForest
from valuewatch.llm.dedup.near import near_duplicates
from valuewatch.llm.dedup.shingles import compute_shingle_sets
from valuewatch.operators.execution import Workspace
from valuewatch.sources.tables import literal_table


def test_threshold_is_inclusive_and_short_or_empty_texts_are_handled(spark):
    texts = {
        1: "a b c d e f",
        2: "A  b\nc d e",
        3: "p q r s t",
        4: "p q r s",
        5: "Solo",
        6: "solo ",
        7: "É",
        8: "é",
    }
    texts |= {9: None, 10: "", 11: " \t", 12: "x x x x", 13: "x x"}
    result = collect_by_id(
        near_duplicates(make_dataframe(spark, texts), shingle_words=2),
        "n_shingles",
        "component_id",
        "kept",
    )
    shingle_counts = {1: 5, 2: 4, 3: 4, 4: 3, 9: 0, 10: 0, 11: 0}
    duplicate_of = {2: 1, 6: 5, 13: 12}
    assert result == {
        key: (
            shingle_counts.get(key, 1),
            duplicate_of.get(key, key),
            key not in duplicate_of,
        )
        for key in texts
    }


def test_matches_brute_force_on_chains_and_dense_clusters_with_or_without_original(
    spark, at_any_size
):
    included_original = generate_text(1, 150)
    omitted_original = generate_text(2, 150)
    chain_words = words(3, 400)
    long_text = generate_text(4, 60_000)
    texts = {
        doc_id: replace_random_words(included_original, doc_id, 2 + doc_id % 10)
        for doc_id in range(120)
    } | {120: included_original}
    texts |= {
        doc_id: replace_random_words(omitted_original, doc_id, 2 + doc_id % 7)
        for doc_id in range(200, 290)
    }
    texts |= {
        400 - step: " ".join(chain_words[step * 9 : step * 9 + 100])
        for step in range(30)
    }
    texts |= dict.fromkeys(range(500, 600), generate_text(5, 40)) | {
        doc_id: generate_text(doc_id, 50) for doc_id in range(600, 640)
    }
    texts |= {700: long_text, 701: replace_random_words(long_text, 0, 900)}
    result = near_duplicates(
        make_dataframe(spark, with_duplicate_and_null_rows(texts)), shingle_words=2
    )
    expected = brute_force.near_duplicates(texts, 2)
    assert collect_by_id(result, "n_shingles", "component_id") == expected
    assert 10 < len({expected[doc_id][1] for doc_id in range(120)}) < 60


def test_candidate_pairs_are_bounded_per_leaf_and_exhaustive_in_small_buckets(spark):
    forest = LSHForest(n_trees=4)
    original = generate_text(0, 200)
    texts = (
        [replace_random_words(original, seed, 1) for seed in range(500)]
        + [generate_text(1, 50)] * 5
        + [generate_text(2, 50)]
    )
    roots, branches = forest.paths(
        *compute_shingle_sets(pa.array([text.encode() for text in texts]), 5)
    )
    rows = zip(range(len(texts)), roots.tolist(), branches.tolist())
    signatures_df = literal_table(
        spark, rows, "doc_id long, roots array<long>, branches array<long>"
    )
    with Workspace(spark) as workspace:
        pairs = forest.neighbours(forest.plant(signatures_df, workspace).rows).collect()
    assert 499 <= sum(pair.second_id < 500 for pair in pairs) < 2 * 500 * forest.n_trees
    assert [pair.evidence for pair in pairs if pair.second_id >= 500] == [
        8 * forest.n_trees
    ] * 10


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(InvalidInputError):
        near_duplicates(make_dataframe(spark, {1: "a"}), similarity=0)
