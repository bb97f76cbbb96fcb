"""Tests for exact deduplication and the Patricia trie."""

import hashlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    make_dataframe,
    generate_text,
    with_duplicate_and_null_rows,
)
from valuewatch.llm.dedup.exact import find_exact_duplicates
from valuewatch.llm.dedup.patricia import PatriciaTrie


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab\x00", max_size=7)))
def test_trie_setdefault_matches_dict(keys):
    trie, reference = PatriciaTrie(), {}
    for value, key in enumerate(keys * 2):
        assert trie.setdefault(key.encode(), value) == reference.setdefault(key, value)


def test_keeps_duplicate_with_most_code_points_then_smallest_id(spark):
    texts = {
        1: "aé",
        2: "a\té",
        3: "a é",
        4: "a\u00a0é",
        5: "Aé",
        6: None,
        7: "",
        8: " \r\n\v\f",
    }
    assert collect_by_id(
        find_exact_duplicates(make_dataframe(spark, texts)),
        "keep_id",
        "group_size",
        "kept",
    ) == {
        **{doc_id: (2, 3, doc_id == 2) for doc_id in (1, 2, 3)},
        **{doc_id: (doc_id, 1, True) for doc_id in (4, 5)},
        **{doc_id: (8, 3, doc_id == 8) for doc_id in (6, 7, 8)},
    }


def test_handles_skewed_groups_and_long_shared_prefixes(spark, at_any_size):
    long_text = generate_text(0, 300_000)
    texts = {
        doc_id: generate_text(doc_id % 3 and doc_id % 50, 20) + " " * (doc_id % 4)
        for doc_id in range(-20, 600)
    }
    texts |= {1000: long_text + "x", 1001: long_text + "y", 1002: long_text + "\nx"}
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[hashlib.sha256("".join(text.split()).encode()).hexdigest()].append(
            (-len(text), doc_id)
        )
    expected = {
        doc_id: (min(group)[1], len(group), digest)
        for digest, group in groups.items()
        for _, doc_id in group
    }
    result = find_exact_duplicates(
        make_dataframe(spark, with_duplicate_and_null_rows(texts))
    )
    assert collect_by_id(result, "keep_id", "group_size", "text_sha256") == expected
