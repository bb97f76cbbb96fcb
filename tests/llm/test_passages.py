"""Tests for passage deduplication and the compact windows used to detect duplicates."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    make_dataframe,
    generate_text,
    with_duplicate_and_null_rows,
    words,
)
from valuewatch.llm.dedup import passages
from valuewatch.llm.dedup.compact_windows import build_compact_windows
from valuewatch.llm.dedup.passages import remove_repeated_passages
from valuewatch.operators.execution import Workspace
from valuewatch.sources import storage


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 6), max_size=60), st.integers(1, 8))
def test_compact_windows_map_each_passage_to_its_leftmost_minimum(values, width):
    low = np.array([0, len(values) // 2])
    high = np.array([len(values) // 2, len(values)])
    windows = build_compact_windows(np.array(values, np.uint32), low, high, width)
    actual = [
        (pos, min_pos)
        for start, end, min_pos in zip(*windows)
        for pos in range(start, end)
    ]
    starts = [
        pos for start, end in zip(low, high) for pos in range(start, end - width + 1)
    ]
    assert actual == [
        (pos, pos + np.argmin(values[pos : pos + width])) for pos in starts
    ]


def get_removed_word_positions(row):
    return {pos for span in row["spans"] for pos in range(span["start"], span["end"])}


def test_removes_later_duplicate_of_50_words_but_not_49(spark):
    long_passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    texts = {
        1: f"one {long_passage} two",
        2: f"Three\n{long_passage.upper()}  four",
        3: f"a {short_passage} b",
        4: f"c {short_passage} d",
    }
    texts |= {5: None, 6: ""}
    columns = ("n_words", "n_removed", "n_repeated", "source_ids", "text")
    assert collect_by_id(
        remove_repeated_passages(make_dataframe(spark, texts)), *columns
    ) == {
        1: (52, 0, 50, [], texts[1]),
        2: (52, 50, 50, [1], "Three\nfour"),
        3: (51, 0, 0, [], texts[3]),
        4: (51, 0, 0, [], texts[4]),
        5: (0, 0, 0, [], ""),
        6: (0, 0, 0, [], ""),
    }


def test_finds_all_exact_duplicates_despite_earlier_partial_matches(spark, at_any_size):
    passage = words(1, 60)
    original = generate_text(2, 300)
    partial_texts = {
        offset: " ".join(
            [
                *words(offset, 20, stem="x"),
                *passage[offset : offset + 42],
                *words(offset, 20, stem="y"),
            ]
        )
        for offset in range(19)
    }
    unique_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(20, 40)}
    texts = (
        partial_texts
        | unique_texts
        | {doc_id: " ".join([f"x{doc_id}", *passage]) for doc_id in (50, 51)}
    )
    texts |= {
        doc_id: replace_random_words(original, doc_id, 25 - doc_id % 25)
        for doc_id in range(100, 160)
    }
    texts |= {
        200: "la " * 500,
        201: f"{generate_text(3, 40_000)} {generate_text(3, 70)}",
        202: f"{generate_text(4, 7)} " * 20,
    }
    result = collect_by_id(
        remove_repeated_passages(
            make_dataframe(spark, with_duplicate_and_null_rows(texts))
        )
    )
    expected = brute_force.find_repeated_words(texts, 50)
    assert {
        doc_id
        for doc_id in texts
        if not expected[doc_id] <= get_removed_word_positions(result[doc_id])
    } == set()
    assert all(
        get_removed_word_positions(result[doc_id]) == expected[doc_id]
        for doc_id in (*partial_texts, *unique_texts, 50, 51, 200, 201, 202)
    )


def test_recall_is_high_at_similarity_threshold_and_zero_below_it(spark):
    edits = {
        "replaced": lambda tokens: [*tokens[:25], "new", *tokens[26:]],
        "inserted": lambda tokens: [*tokens[:25], "new", *tokens[25:]],
        "deleted": lambda tokens: [*tokens[:25], *tokens[26:]],
        "twice": lambda tokens: [
            *tokens[:15],
            "new",
            *tokens[16:35],
            "newer",
            *tokens[36:],
        ],
    }
    texts, doc_ids = {}, {}
    for i, (edit_type, apply_edit) in enumerate(edits.items()):
        doc_ids[edit_type] = range(1000 + 100 * i, 1100 + 100 * i)
        for doc_id in doc_ids[edit_type]:
            texts |= {
                -doc_id: generate_text(doc_id, 51),
                doc_id: " ".join(apply_edit(words(doc_id, 51))),
            }
    source_ids = collect_by_id(
        remove_repeated_passages(make_dataframe(spark, texts)), "source_ids"
    )
    recall = {
        edit_type: np.mean(
            [source_ids[doc_id] == [-doc_id] for doc_id in doc_ids[edit_type]]
        )
        for edit_type in edits
    }
    assert recall.pop("twice") == 0 and min(recall.values()) >= 0.9


def find_near_duplicate_words(texts):
    """Find near-duplicate word positions by pairwise shingle Jaccard similarity. Supports word substitutions only."""
    passages_by_endpoints, result = {}, {}
    for doc_id in sorted(texts):
        tokens, result[doc_id] = brute_force.split(texts[doc_id]), set()
        shingles = [tuple(tokens[pos : pos + 5]) for pos in range(len(tokens) - 4)]
        for pos in range(len(tokens) - 49):
            passage, candidates = set(
                shingles[pos : pos + 46]
            ), passages_by_endpoints.setdefault((shingles[pos], shingles[pos + 45]), [])
            if any(
                5 * len(passage & candidate) >= 4 * len(passage | candidate)
                for candidate in candidates
            ):
                result[doc_id].update(range(pos, pos + 50))
            candidates.append(passage)
    return result


def test_earlier_partial_matches_do_not_reduce_near_duplicate_recall(spark):
    pairs, partial_texts = {}, {}
    for case in range(60):
        passage = words(case, 50)
        edited = [
            *passage[:25],
            "new",
            *passage[26 if case < 40 else 25 : 50 if case < 40 else 49],
        ]
        pairs |= {1000 + case: " ".join(passage), 2000 + case: " ".join(edited)}
        partial_texts[case] = " ".join([*words(case, 8, stem="x"), *passage[:42]])
        partial_texts[100 + case] = " ".join([*passage[8:], *words(case, 8, stem="y")])
    baseline, result = (
        collect_by_id(remove_repeated_passages(make_dataframe(spark, texts)))
        for texts in (pairs, partial_texts | pairs)
    )
    detected_ids = {doc_id for doc_id in pairs if baseline[doc_id]["spans"]}
    expected = find_near_duplicate_words(partial_texts | pairs)
    assert len(detected_ids) >= 54 and all(
        result[doc_id]["spans"] == baseline[doc_id]["spans"] for doc_id in detected_ids
    )
    ids_without_insertions = (
        *partial_texts,
        *range(1000, 1060),
        *detected_ids.intersection(range(2000, 2040)),
    )
    assert all(
        get_removed_word_positions(result[doc_id]) == expected[doc_id]
        for doc_id in ids_without_insertions
    )


def test_finds_near_duplicate_among_many_texts_with_same_prefix_and_suffix(
    spark, at_any_size
):
    texts = {}
    for case in range(5):
        passage = words(case, 50)
        for variant in range(70):
            replacements = {
                10 + variant % 10: f"x{variant}",
                32 + variant // 10: f"y{variant}",
            }
            texts[100 * case + variant] = " ".join(
                replacements.get(pos, word) for pos, word in enumerate(passage)
            )
        texts |= {
            1000 + case: " ".join(passage),
            2000 + case: " ".join([*passage[:25], "new", *passage[26:]]),
        }
    result = collect_by_id(remove_repeated_passages(make_dataframe(spark, texts)))
    expected = find_near_duplicate_words(texts)
    # A pair that shares no signature is a false negative with or without the other texts.
    baseline = collect_by_id(
        remove_repeated_passages(
            make_dataframe(
                spark, {doc_id: texts[doc_id] for doc_id in texts if doc_id >= 1000}
            )
        ),
        "spans",
    )
    false_negatives = {
        doc_id: set() for doc_id in range(2000, 2005) if not baseline[doc_id]
    }
    assert (
        len(false_negatives) <= 1
        and {doc_id: get_removed_word_positions(row) for doc_id, row in result.items()}
        == expected | false_negatives
    )
    assert all(
        result[2000 + case]["source_ids"] == [1000 + case]
        for case in range(5)
        if 2000 + case not in false_negatives
    )


def make_copies_with_recurring_edits(count):
    """Return passage copies with four words replaced. Edits recur, but any two copies differ in at least two words."""
    passage = words(1, 50)
    variant_pairs = (divmod(doc_id, round(count**0.5)) for doc_id in range(count))
    edits = (
        {15: f"x{x_id}", 25: f"x{x_id}", 35: f"y{y_id}", 42: f"y{y_id}"}
        for x_id, y_id in variant_pairs
    )
    return {
        doc_id: " ".join(map(replacements.get, range(50), passage))
        for doc_id, replacements in enumerate(edits)
    }


def test_staged_row_count_scales_linearly_for_copies_with_recurring_edits(
    spark, monkeypatch
):
    original_stage = Workspace.stage
    row_counts = []
    max_row_counts = []

    def spy_stage(workspace, rows, **metrics):
        staged = original_stage(workspace, rows, **metrics)
        row_counts.append(staged.n_rows)
        return staged

    monkeypatch.setattr(Workspace, "stage", spy_stage)
    for texts in (
        make_copies_with_recurring_edits(100),
        make_copies_with_recurring_edits(400),
    ):
        result = collect_by_id(remove_repeated_passages(make_dataframe(spark, texts)))
        assert {
            doc_id: get_removed_word_positions(row) for doc_id, row in result.items()
        } == find_near_duplicate_words(texts)
        max_row_counts.append(max(row_counts))
    assert max_row_counts[1] <= 5 * max_row_counts[0]


def test_result_is_independent_of_page_and_tile_size(spark, monkeypatch):
    texts = make_copies_with_recurring_edits(100)
    texts |= {
        1000 + doc_id: texts[doc_id].replace(f" {words(1, 50)[7]} ", f" new{doc_id} ")
        for doc_id in range(0, 100, 7)
    }
    texts |= {
        2000 + i: f"{generate_text(2, 14)} x{i} y{i} {generate_text(3, 14)} " * 40
        for i in range(3)
    }
    baseline = collect_by_id(remove_repeated_passages(make_dataframe(spark, texts)))
    # Document 63 shares no signature with its near-duplicate.
    assert all(
        baseline[1000 + doc_id]["source_ids"] == ([] if doc_id == 63 else [doc_id])
        for doc_id in range(0, 100, 7)
    )
    monkeypatch.setattr(passages, "PAGE_HOLDERS", 4)
    monkeypatch.setattr(passages, "TILE_PASSAGES", 16)
    assert (
        collect_by_id(remove_repeated_passages(make_dataframe(spark, texts)))
        == baseline
    )


def test_repeated_word_runs_stage_few_rows_and_intermediate_tables_are_deleted(
    spark, monkeypatch
):
    texts = {
        doc_id: " ".join(word for word in words(doc_id, 6) for _ in range(40))
        for doc_id in range(5)
    }
    texts |= {
        doc_id + 5 * copy: text for doc_id, text in texts.items() for copy in (1, 2, 3)
    }
    original_stage = Workspace.stage
    row_counts = []
    columns_by_path = {}
    retained_columns = set()

    def spy_stage(workspace, rows, **metrics):
        staged = original_stage(workspace, rows, **metrics)
        row_counts.append(staged.n_rows)
        columns_by_path.update(
            dict.fromkeys(staged.rows.inputFiles()[:1], rows.columns)
        )
        retained_columns.clear()
        retained_columns.update(
            *(
                columns
                for path, columns in columns_by_path.items()
                if storage.exists(spark, path)
            )
        )
        return staged

    monkeypatch.setattr(Workspace, "stage", spy_stage)
    removed_counts = collect_by_id(
        remove_repeated_passages(make_dataframe(spark, texts)), "n_removed"
    )
    assert all(removed_counts[doc_id] == 240 for doc_id in range(5, 20))
    assert max(row_counts) <= 3 * 240 * len(texts)
    assert "shift" in retained_columns and not retained_columns & {
        "signature",
        "shingle",
        "words",
    }


def test_staged_row_count_scales_with_duplicates_not_word_count(spark, monkeypatch):
    texts = {doc_id: generate_text(doc_id, 3000) for doc_id in range(20)}
    texts |= {
        100 + doc_id: replace_random_words(texts[doc_id], doc_id, 1)
        for doc_id in range(5)
    }
    original_stage, row_counts = Workspace.stage, []

    def spy_stage(workspace, rows, **metrics):
        staged = original_stage(workspace, rows, **metrics)
        row_counts.append(staged.n_rows)
        return staged

    monkeypatch.setattr(Workspace, "stage", spy_stage)
    source_ids = collect_by_id(
        remove_repeated_passages(make_dataframe(spark, texts)), "source_ids"
    )
    assert source_ids == {
        doc_id: [doc_id - 100] if doc_id >= 100 else [] for doc_id in texts
    }
    assert sum(row_counts) <= 3000 * len(texts) / 100


def test_candidate_ranking_is_independent_of_arrow_batch_size(spark):
    texts = make_copies_with_recurring_edits(100)
    texts |= {
        1000 + doc_id: texts[doc_id].replace(f" {words(1, 50)[7]} ", f" new{doc_id} ")
        for doc_id in range(0, 100, 7)
    }
    texts |= {
        2000 + seed: replace_random_words("la " * 70, seed, 3) for seed in range(40)
    }
    baseline = collect_by_id(remove_repeated_passages(make_dataframe(spark, texts)))
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 3)
    try:
        assert (
            collect_by_id(remove_repeated_passages(make_dataframe(spark, texts)))
            == baseline
        )
    finally:
        spark.conf.unset(config_key)
