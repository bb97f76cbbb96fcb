"""Tests for first-occurrence lookup over packed records and for span merging within a task."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_dataframe
from valuewatch.llm.common import firsts
from valuewatch.llm.common.documents import select_document_bytes
from valuewatch.llm.common.packs import from_records
from valuewatch.llm.common.spans import merge_span_arrays


@pytest.mark.parametrize("hot_key_rows", [1, 100, 100_000])
def test_repeated_keys_map_to_first_occurrence_across_blocks(
    spark, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(firsts, "GROUP_RECORDS", 100)
    monkeypatch.setattr(firsts, "HOT_KEY_ROWS", hot_key_rows)
    rng = random.Random(1)
    dtype = np.dtype(firsts.OCCURRENCE)
    keys_by_doc = {
        i << 40: [rng.randrange(-1, 4 ** rng.randrange(7)) for _ in range(i % 50)]
        for i in range(-50, 50)
    }
    texts_df = select_document_bytes(
        make_dataframe(
            spark,
            {doc_id: " ".join(map(str, keys)) for doc_id, keys in keys_by_doc.items()},
        )
    )

    def extract_occurrences(batch):
        rows = batch.to_pylist()
        records = [
            (int(key), row["doc_id"], i)
            for row in rows
            for i, key in enumerate(row["text"].split())
        ]
        return np.array(records[::-1], dtype)

    def to_columns(records):
        yield {name: column.copy() for name, column in from_records(records).items()}

    schema = "key long, doc_id long, position int, source_id long, source_position int"
    result = firsts.map_with_first_occurrence(
        texts_df.repartition(12), extract_occurrences, dtype, 2500, to_columns, schema
    )
    occurrences = sorted(
        (key, doc_id, i)
        for doc_id, keys in keys_by_doc.items()
        for i, key in enumerate(keys)
    )
    first_by_key = {key: location for key, *location in reversed(occurrences)}
    counts = Counter(key for key, *_ in occurrences)
    assert sorted(map(tuple, result.collect())) == [
        (*row, *first_by_key[row[0]]) for row in occurrences if counts[row[0]] > 1
    ]


def test_hot_key_is_distributed_evenly_across_buckets():
    block = np.zeros(20_000, [*firsts.OCCURRENCE, ("is_hot", "?")])
    sizes = [
        len(pack)
        for packs in firsts._pack_by_bucket(block, 20, 100)
        for pack in packs["records"].to_pylist()
    ]
    assert sum(sizes) == block.nbytes and max(sizes) <= 1.2 * block.nbytes / 20


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-1, 1), st.integers(0, 30), st.integers(1, 9)),
        max_size=20,
    )
)
def test_merges_overlapping_and_adjacent_spans(spans):
    doc_id, start, length = np.array(spans, np.int64).reshape(-1, 3).T
    merged = merge_span_arrays(start, start + length, doc_id=doc_id)
    covered = {
        (key, i) for key, offset, count in spans for i in range(offset, offset + count)
    }
    starts = sorted((key, i) for key, i in covered if (key, i - 1) not in covered)
    ends = sorted((key, i + 1) for key, i in covered if (key, i + 1) not in covered)
    assert (
        list(zip(merged["doc_id"], merged["start"])) == starts
        and list(zip(merged["doc_id"], merged["end"])) == ends
    )
