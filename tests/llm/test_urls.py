"""Tests for URL filtering with listed (allowlist/blocklist) and mined rules. All URLs are synthetic."""

import random
from itertools import combinations

from tests.llm.corpora import make_dataframe
from tests.support import records, to_sorted_tuples
from valuewatch.llm.filters.association_rules import (
    RULES_SCHEMA,
    RuleThresholds,
    mine_rules,
)
from valuewatch.llm.filters.urls import classify_urls, learn_url_rules
from valuewatch.llm.jobs import LISTED_URL_RULES
from valuewatch.sources.tables import literal_table

PAGES_SCHEMA = "page_id long, url string"


def listed(spark, rules=LISTED_URL_RULES):
    return literal_table(
        spark,
        [*rules, (None, "/", "block")],
        "host string, path string, verdict string",
    )


def test_applies_longest_matching_listed_rule_and_allows_malformed_urls(
    spark, at_any_size
):
    expected = {
        "http://A.Example.COM/en/1?q#f": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://x.www.example.com/en/": (
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://www.a.example.com/en/": (
            "www.a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "ftp://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
        "http://É.net/es": ("É.net", "/es", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://a.com?x=/en/": ("a.com", "", None, "allow"),
        f"http://{'a.' * 20_000}net/es/\n": (
            f"{'a.' * 20_000}net",
            "/es/\n",
            "net/es/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(expected), (None, "")]
    classified_rows = records(
        classify_urls(
            make_dataframe(spark, rows * 2, PAGES_SCHEMA),
            listed(spark),
            literal_table(spark, [], RULES_SCHEMA),
        )
    )
    assert len(classified_rows) == len(rows)
    actual = {
        row["page_id"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in classified_rows
    }
    assert actual == {page_id: expected[url] for page_id, url in rows}


def test_mines_minimal_rules_meeting_support_and_confidence_thresholds(spark):
    rng, examples = random.Random(0), []
    for _ in range(600):
        tokens = set(rng.sample("abcdefghij", 4))
        is_blocked = {"a", "b"} <= tokens or {"c", "d", "e"} <= tokens
        examples.append((sorted(tokens), is_blocked != (rng.random() < 0.05)))
    expected = {}
    for tokens in (
        tokens for size in range(1, 5) for tokens in combinations("abcdefghij", size)
    ):
        labels = [
            is_blocked
            for example_tokens, is_blocked in examples
            if set(tokens) <= set(example_tokens)
        ]
        if sum(labels) >= max(5, 0.6 * len(labels)) and not any(
            set(rule) < set(tokens) for rule in expected
        ):
            expected[tokens] = (sum(labels), sum(labels) / len(labels))
    examples_df = literal_table(
        spark,
        [*examples, (None, True), (["a"], None)],
        "tokens array<string>, blocked boolean",
    )
    mined_rules = {
        tuple(rule.antecedent): (rule.support, rule.confidence)
        for rule in mine_rules(examples_df).collect()
    }
    assert mined_rules == expected and {("a", "b"), ("c", "d", "e")} <= set(mined_rules)


def test_combines_low_confidence_tokens_despite_many_higher_confidence_tokens(
    spark, at_any_size
):
    rng = random.Random(2)
    template = [f"t{token_index}" for token_index in range(40)]
    examples = []
    for i in range(900):
        tokens, is_templated = set(rng.sample("abcdefghij", 4)), i % 4 > 0
        is_blocked = is_templated and (
            {"a", "b"} <= tokens or {"c", "d", "e"} <= tokens or rng.random() < 0.2
        )
        examples.append(([*sorted(tokens), *template * is_templated], is_blocked))
    # Template tokens always co-occur, so a minimal rule contains at most one of them.
    expected = {}
    labelled_sets = [
        (set(example_tokens), is_blocked) for example_tokens, is_blocked in examples
    ]
    for letters in (
        letters for size in range(5) for letters in combinations("abcdefghij", size)
    ):
        matching_examples = [
            (example_tokens, is_blocked)
            for example_tokens, is_blocked in labelled_sets
            if example_tokens.issuperset(letters)
        ]
        for tokens in filter(
            None, (letters, *((*letters, token) for token in template))
        ):
            labels = [
                is_blocked
                for example_tokens, is_blocked in matching_examples
                if example_tokens.issuperset(tokens)
            ]
            if sum(labels) >= max(5, 0.6 * len(labels)) and not any(
                set(rule) < set(tokens) for rule in expected
            ):
                expected[tokens] = (sum(labels), sum(labels) / len(labels))
    examples_df = literal_table(
        spark, examples, "tokens array<string>, blocked boolean"
    )
    mined_rules = {
        tuple(rule.antecedent): (rule.support, rule.confidence)
        for rule in mine_rules(examples_df).collect()
    }
    assert mined_rules == expected and ("a", "b") in mined_rules


def test_mined_rules_classify_unseen_urls_unless_a_listed_rule_matches(spark):
    rng = random.Random(1)
    host_tokens = ["free", "casino", "news", "shop", "blog", "wiki"]
    hosts = [rng.sample(host_tokens, 2) for _ in range(900)]
    rows = [
        (f"http://{'-'.join(host)}.org/p/{i}", set(host) == {"free", "casino"})
        for i, host in enumerate(hosts)
    ]
    long_url = "http://spam.info/" + "/".join(
        first + second for first in "abcdefgh" for second in "abcdefgh"
    )
    labelled_df = make_dataframe(
        spark,
        [*rows[:600], *[(long_url, True)] * 300, (None, True)],
        "url string, blocked boolean",
    )
    rules_df = learn_url_rules(labelled_df, RuleThresholds(min_confidence=0.8))
    held_out = [*rows[600:], ("http://free-casino.com/", False), (long_url, True)]
    classified_df = classify_urls(
        make_dataframe(
            spark,
            [(page_id, url) for page_id, (url, _) in enumerate(held_out)],
            PAGES_SCHEMA,
        ),
        listed(spark),
        rules_df,
    )
    blocked_rows = to_sorted_tuples(classified_df.where("verdict = 'block'"), "page_id")
    assert {page_id for (page_id,) in blocked_rows} == {
        page_id for page_id, (_, is_blocked) in enumerate(held_out) if is_blocked
    }
