"""Tests for benchmark decontamination and the positional index."""

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_dataframe,
    generate_text,
    with_duplicate_and_null_rows,
)
from tests.support import to_sorted_tuples
from valuewatch.llm.filters.decontamination import measure_contamination
from valuewatch.llm.filters.positional_index import PositionalIndex
from valuewatch.sources.tables import literal_table

BENCHMARK_SCHEMA = "item_id long, text string"


def test_contamination_matches_brute_force(spark, at_any_size):
    item_text = generate_text(1, 30)
    repetitive_text = generate_text(2, 40, vocabulary=3)
    items = [
        (10, item_text),
        (10, item_text),
        (9, f"{generate_text(3, 5)} {item_text[:110]}"),
        (2, "Éa, B-c"),
        (3, "ha " * 20),
        (4, repetitive_text),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, "nameless item"),
        (7, "never seen anywhere"),
        (8, "𠮷\u00a0x"),
    ]
    texts = {
        doc_id: f"{generate_text(doc_id + 50, doc_id * 3)} {item_text[doc_id:].upper()}"
        for doc_id in range(0, 150, 2)
    }
    texts |= {
        200: "Éa b_C éa b c",
        201: "ha! " * 300,
        202: generate_text(4, 9000, vocabulary=3),
    }
    texts |= {203: "a nameless item 𠮷\u00a0X", 204: None, 205: "", 206: "..."}
    texts |= {207: f"{generate_text(5, 60_000)} {item_text}", 208: repetitive_text}
    result = measure_contamination(
        make_dataframe(spark, with_duplicate_and_null_rows(texts)),
        make_dataframe(spark, items, BENCHMARK_SCHEMA),
    )
    assert collect_by_id(
        result, "n_words", "spans", "item_ids"
    ) == brute_force.find_contamination(texts, items)


def test_five_percent_threshold_is_inclusive_and_twelve_word_overlap_is_ignored(spark):
    item_text = generate_text(1, 13)
    texts = {
        1: f"{item_text} {generate_text(2, 247)}",
        2: f"{item_text} {generate_text(2, 248)}",
        3: generate_text(1, 12),
        4: None,
    }
    result = measure_contamination(
        make_dataframe(spark, texts),
        make_dataframe(spark, [(1, item_text)], BENCHMARK_SCHEMA),
    )
    assert collect_by_id(result, "n_hit", "contaminated") == {
        1: (13, True),
        2: (13, False),
        3: (0, False),
        4: (0, False),
    }


def test_empty_benchmark_produces_no_matches(spark):
    result = measure_contamination(
        make_dataframe(spark, {1: "two words"}),
        make_dataframe(spark, [], BENCHMARK_SCHEMA),
    )
    assert collect_by_id(result, "n_words", "n_hit", "item_ids", "contaminated") == {
        1: (2, 0, [], False)
    }


def test_persisted_index_finds_exact_and_proximity_matches(spark, out):
    texts = {
        1: "the rare old cat",
        2: "the very rare and old cat",
        3: "the rare cat old",
        4: "the rare x x x old cat",
    }
    docs = make_dataframe(spark, texts | {5: "the old cat the old cat"})
    PositionalIndex.build(docs, str(out))
    rows = [(1, ["the", "rare", "old", "cat"]), (2, []), (3, None)]
    phrases_df = literal_table(spark, rows, "phrase_id long, terms array<string>")
    matches_df = PositionalIndex.open(docs, str(out)).search(phrases_df, slop=2)
    assert to_sorted_tuples(matches_df, "doc_id", "start", "end", "displacement") == [
        (1, 0, 4, 0),
        (2, 1, 5, 1),
        (3, 0, 4, 1),
    ]
