"""Association rules of the form "token set => blocked", mined with FP-growth and matched with an inverted index."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuewatch.llm.common.batches import map_partitions, estimate_partition_count
from valuewatch.llm.filters.pattern_growth import grow_rules
from valuewatch.operators.execution import Materialized, Workspace, stage
from valuewatch.operators.joins import skew_aware_join
from valuewatch.sources.tables import literal_table

RULES_SCHEMA = "antecedent array<string>, key string, support long, confidence double"


@dataclass(frozen=True)
class RuleThresholds:
    """Minimum support and confidence required to keep a rule.

    *Support*, the number of matching blocked examples, must reach both `min_examples` and the fraction `min_support` of
    all blocked examples. *Confidence*, the fraction of matching examples that are blocked, must reach `min_confidence`.
    """

    min_support: float = 0.01
    min_examples: int = 5
    min_confidence: float = 0.6


def mine_rules(
    examples: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Mine rules from rows of distinct `tokens` and a boolean `blocked` label, pruning any implied by a shorter rule.

    A rule's `key` is its rarest token, which `match_rules` uses as the join key. Returns no rules if there are no
    blocked examples. All frequent tokens in every example are considered, and each key is mined independently.
    """
    spark = examples.sparkSession
    with Workspace(spark) as workspace:
        labelled = examples.where("blocked IS NOT NULL").select("tokens", "blocked")
        with_ids = labelled.withColumn("example", F.monotonically_increasing_id())
        staged = workspace.stage(with_ids, n_blocked=F.count_if("blocked"))
        n_blocked = staged.metrics["n_blocked"]
        min_count = max(
            thresholds.min_examples, math.ceil(thresholds.min_support * n_blocked), 1
        )
        if n_blocked < min_count:
            return literal_table(spark, [], RULES_SCHEMA)

        count_aggs = (
            F.count_if("blocked").alias("support"),
            F.count(F.lit(1)).alias("n_fitting"),
        )
        occurrences = staged.rows.select(
            "example", "blocked", F.explode("tokens").alias("token")
        )
        frequent_tokens = workspace.stage(
            occurrences.groupBy("token")
            .agg(*count_aggs)
            .where(F.col("support") >= min_count)
        )
        confidence = F.col("support") / F.col("n_fitting")
        is_rule = confidence >= thresholds.min_confidence
        single_token_rules = frequent_tokens.rows.where(is_rule).select(
            F.array("token"), "token", "support", confidence
        )
        low_confidence = skew_aware_join(
            occurrences,
            frequent_tokens.narrowed(lambda tokens: tokens.where(~is_rule)),
            ["token"],
        )
        pattern_bases = (
            _build_pattern_bases(low_confidence)
            .repartition(estimate_partition_count(staged.rows), "key")
            .sortWithinPartitions("key")
        )
        multi_token_rules = map_partitions(
            pattern_bases,
            partial(grow_rules, min_count, thresholds.min_confidence),
            RULES_SCHEMA,
        )
        return stage(
            _prune_redundant_rules(
                workspace.stage(multi_token_rules.union(single_token_rules))
            )
        ).rows


def _build_pattern_bases(occurrences: DataFrame) -> DataFrame:
    """Build the conditional pattern base of each `key` token: each distinct prefix `path` with its example counts."""
    tokens_by_frequency = F.sort_array(
        F.collect_list(F.struct("n_fitting", "token")), asc=False
    )["token"]
    baskets = occurrences.groupBy("example", "blocked").agg(
        tokens_by_frequency.alias("items")
    )
    exploded = baskets.select("*", F.posexplode("items").alias("depth", "key"))
    paths = exploded.groupBy("key", F.slice("items", 1, F.col("depth")).alias("path"))
    return paths.agg(
        F.count_if("blocked").alias("n_blocked"),
        F.count_if(~F.col("blocked")).alias("n_allowed"),
    )


def match_rules(df: DataFrame, rules: Materialized) -> DataFrame:
    """Join each row to every rule whose antecedent is a subset of its `tokens`.

    A row is compared only with rules keyed by one of its tokens, which avoids a cross join.
    """
    candidates = skew_aware_join(
        df.withColumn("key", F.explode("tokens")), rules, ["key"]
    )
    return candidates.where(_is_subset(F.col("antecedent"), F.col("tokens")))


def _is_subset(subset: Column, whole: Column) -> Column:
    return F.forall(subset, lambda token: F.array_contains(whole, token))


def _prune_redundant_rules(rules: Materialized) -> DataFrame:
    matches = match_rules(rules.rows.select(F.col("antecedent").alias("tokens")), rules)
    redundant = matches.where(F.size("antecedent") < F.size("tokens")).select(
        F.col("tokens").alias("antecedent")
    )
    return rules.rows.join(redundant, "antecedent", "left_anti")
