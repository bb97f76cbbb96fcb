"""URL filtering with a curated allow/block list, falling back to rules mined from labelled pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuewatch.llm.common.words import lower_ascii
from valuewatch.llm.filters.association_rules import (
    RuleThresholds,
    match_rules,
    mine_rules,
)
from valuewatch.operators.execution import stage
from valuewatch.operators.joins import skew_aware_join

# Captures the host, path and query after the first `://`.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _URL_PATTERN, group
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`; empty if there is no `://`."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct alphabetic tokens of the host, path and query, prefixed by URL part, e.g. `host:example`.

    Digits are excluded because they usually identify individual pages, which rules should not target.
    """

    def tokenize_part(part_name: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{part_name}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def learn_url_rules(
    labelled_urls: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Mine blocking rules from all rows of `url` and a boolean `blocked` label. Unlabelled rows are ignored."""
    return mine_rules(
        labelled_urls.select(tokenize_url(F.col("url")).alias("tokens"), "blocked"),
        thresholds,
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Allow or block each page (`page_id`, `url`).

    A listed rule (`host`, `path`, `verdict`) matches its host and all subdomains when its path is a prefix of the URL
    path. The longest match takes precedence, with ties broken by the longer host, then in favour of `block`. If no
    listed rule matches, the page is blocked when it matches any of the `mined_rules` from `learn_url_rules`.

    Returns `page_id`, `host`, `path`, `rule` (the listed rule), `verdict`, `mined_rule` (the highest-confidence mined
    match) and its `confidence`. A URL that is null or lacks `://` gets an empty host and path and is allowed.
    Rows are deduplicated, a null `page_id` is preserved, and empty input returns no rows. Listed rules containing a
    null are ignored.
    """
    url = F.col("url")
    parsed = pages.select(
        "page_id",
        url.cast("string"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    mined_matches = match_rules(
        parsed.withColumn("tokens", tokenize_url(url)), stage(mined_rules)
    )
    mined_matches = mined_matches.select(
        *parsed.columns, F.struct("confidence", "support", "antecedent").alias("mined")
    )
    candidates = parsed.unionByName(
        _match_listed_rules(parsed, listed_rules), True
    ).unionByName(mined_matches, True)
    best_matches = candidates.groupBy(*parsed.columns).agg(
        F.max("listed").alias("listed"), F.max("mined").alias("mined")
    )
    verdict = F.coalesce(
        "listed.verdict", F.when(F.col("mined").isNull(), "allow").otherwise("block")
    )
    return best_matches.select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        verdict.alias("verdict"),
        F.col("mined.antecedent").alias("mined_rule"),
        "mined.confidence",
    )


def _match_listed_rules(parsed: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return one row per page and matching listed rule, using an equi-join on the host's domain suffixes."""
    rules = listed_rules.select(
        lower_ascii(F.col("host")).alias("domain"),
        F.col("path").alias("prefix"),
        "verdict",
    ).dropna()
    rules = stage(rules, n_labels=F.max(F.size(F.split("domain", r"\."))))
    label_counts = range(1, (rules.metrics["n_labels"] or 1) + 1)
    suffixes = F.array(
        *(F.substring_index("host", ".", -count) for count in label_counts)
    )
    domain_matches = skew_aware_join(
        parsed.withColumn("domain", F.explode(F.array_distinct(suffixes))),
        rules,
        ["domain"],
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.length("domain"), "verdict", rule.alias("rule")
    )
    return domain_matches.where(F.col("path").startswith(F.col("prefix"))).select(
        *parsed.columns, precedence.alias("listed")
    )
