"""Tests for the helpers shared by the corpus operators."""

import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import make_dataframe
from valuewatch.llm.common import components
from valuewatch.llm.common.batches import rebatch_by_key
from valuewatch.llm.common.documents import deduplicate_by_doc_id, exclude_documents
from valuewatch.llm.common.planes import LAYOUTS, PlaneCodec
from valuewatch.llm.common.words import WordBatch
from valuewatch.operators.execution import Workspace
from valuewatch.sources.tables import literal_table


@settings(database=None, deadline=None)
@given(st.lists(st.text("aAbÉé\x00 \n\v\u00a0", max_size=40), min_size=1, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = WordBatch.split(
        pa.array([b"sliced off", *(text.encode() for text in texts)])[1:]
    )
    expected = [brute_force.split(text) for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@pytest.mark.parametrize("layout", LAYOUTS)
@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), max_size=50))
def test_plane_codec_round_trip(layout, values):
    codec = PlaneCodec(layout)
    assert (
        codec.unpack(codec.pack(np.array(values, np.uint32)), len(values)).tolist()
        == values
    )


def test_plane_codec_detects_corruption():
    (plane,) = PlaneCodec().pack(np.arange(200, dtype=np.uint32))
    # Simulate corruption by flipping one bit.
    with pytest.raises(zstandard.ZstdError):
        PlaneCodec().unpack([plane[:50] + bytes([plane[50] ^ 1]) + plane[51:]], 200)


def test_rebatch_by_key_splits_at_group_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2], [2], [3, 4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1, 1],
        [2, 2, 3],
        [4],
    ]


def test_deduplication_keeps_longest_text_and_exclusion_preserves_columns(spark):
    rows = [("b", 1), ("aa", 1), (None, 1), ("ab", 1), (None, 2), ("x", None), ("y", 3)]
    docs = make_dataframe(spark, rows, "text string, doc_id long")
    assert sorted(row[1::-1] for row in deduplicate_by_doc_id(docs).collect()) == [
        (1, "ab"),
        (2, None),
        (3, "y"),
    ]
    filtered_df = exclude_documents(
        docs, literal_table(spark, [(3,), (3,), (None,)], "doc_id long")
    )
    assert filtered_df.columns == docs.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [1, 2]


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 600)), (7, 7)]
    edges += [
        (rng.randrange(2000, 2150), rng.randrange(2000, 2150)) for _ in range(100)
    ]
    with Workspace(spark) as workspace:
        result = components.connected_components(
            workspace.stage(literal_table(spark, edges, "a long, b long")), workspace
        )
        pairs = sorted(map(tuple, result.rows.collect()))
    expected = brute_force.find_components(
        {node for edge in edges for node in edge}, edges
    )
    assert pairs == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
