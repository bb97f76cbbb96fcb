"""FP-growth (Han, Pei and Yin, 2000) on labelled examples, pruning branches that cannot produce a minimal rule.

Enumerating all frequent itemsets first, as MLlib does, would generate 2^n of them for one repeated example of n tokens.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from valuewatch.llm.common.batches import Batches, Columns

Tokens = tuple[str, ...]
# An FP-tree branch: tokens by descending frequency, with the counts of blocked and allowed examples that end there.
Branch = tuple[Tokens, int, int]


def grow_rules(
    min_count: int, min_confidence: float, batches: Batches
) -> Iterator[Columns]:
    """Yield multi-token rules, including all minimal ones, from conditional pattern bases sorted by `key`."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, pattern_base in groupby(rows, itemgetter("key")):
        branches = [
            (tuple(row["path"]), row["n_blocked"], row["n_allowed"])
            for row in pattern_base
        ]
        if rules := list(_grow_patterns((key,), branches, min_count, min_confidence)):
            yield {
                "key": [key] * len(rules),
                **dict(zip(("antecedent", "support", "confidence"), zip(*rules))),
            }


def _grow_patterns(
    itemset: Tokens, pattern_base: list[Branch], min_count: int, min_confidence: float
) -> Iterator[tuple[list[str], int, float]]:
    """Yield rules by extending an itemset that is not yet a rule with tokens from its conditional pattern base.

    Recursion stops at a token that completes a rule. Tokens present in all of the itemset's allowed examples are
    skipped, since any rule containing such a token would also hold without it.
    """
    blocked_counts = Counter()
    allowed_counts = Counter()
    for path, n_blocked, n_allowed in pattern_base:
        for token in path:
            blocked_counts[token] += n_blocked
            allowed_counts[token] += n_allowed
    total_allowed = sum(n_allowed for _, _, n_allowed in pattern_base)
    candidates = set()
    for token, support in blocked_counts.items():
        if support < min_count or allowed_counts[token] == total_allowed:
            continue
        if (
            confidence := support / (support + allowed_counts[token])
        ) >= min_confidence:
            yield sorted((*itemset, token)), support, confidence
        else:
            candidates.add(token)

    tree = _merge_branches(
        (tuple(token for token in path if token in candidates), *counts)
        for path, *counts in pattern_base
    )
    # Allowed examples that contain every candidate token match any longer rule, giving an upper bound on its confidence.
    min_false_positives = sum(
        n_allowed for path, _, n_allowed in tree if len(path) == len(candidates)
    )
    branches_by_token = defaultdict(list)
    for branch in tree:
        for token in branch[0]:
            branches_by_token[token].append(branch)
    for token, branches in branches_by_token.items():
        if (
            blocked_counts[token] / (blocked_counts[token] + min_false_positives)
            >= min_confidence
        ):
            prefixes = _merge_branches(
                (path[: path.index(token)], *counts) for path, *counts in branches
            )
            yield from _grow_patterns(
                (*itemset, token), prefixes, min_count, min_confidence
            )


def _merge_branches(branches: Iterable[Branch]) -> list[Branch]:
    blocked_counts = Counter()
    allowed_counts = Counter()
    for path, n_blocked, n_allowed in branches:
        blocked_counts[path] += n_blocked
        allowed_counts[path] += n_allowed
    return [
        (path, blocked_counts[path], allowed_counts[path]) for path in blocked_counts
    ]
