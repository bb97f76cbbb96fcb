"""Exact candidate generation for partially clustered sets, using prefix filtering (Xiao et al., 2008).

Each set's shingles are sorted by ascending frequency. The overlap of two sets is bounded by the length of each set's
suffix starting at their first shared shingle. This gives every shingle in a set a size bound, stored as `reach`: the
size of the largest set that could still meet the similarity threshold if that shingle were the first one shared.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuewatch.llm.common.components import with_components
from valuewatch.operators.execution import Materialized, Workspace
from valuewatch.operators.joins import skew_aware_join

_MEMBER_COLUMNS = ("doc_id", "component_id", "size", "reach")


def build_prefix_index(
    shingle_sets: DataFrame, threshold: Fraction, work: Workspace
) -> DataFrame:
    """Return `doc_id`, `size`, `shingle` and `reach` for shingles that could be the first shared by a similar pair."""
    size = F.size("shingles").cast("long").alias("size")
    shingles = shingle_sets.select(
        "doc_id", size, F.explode("shingles").alias("shingle")
    )
    shared_counts = work.stage(shingles.groupBy("shingle").count().where("count > 1"))
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle"))
        .cast("long")
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_match_size = F.call_function(
        "div", suffix_length * (numerator + denominator), F.lit(numerator)
    ) - F.col("size")
    postings = (
        skew_aware_join(shingles, shared_counts, ["shingle"])
        .withColumn("reach", max_match_size)
        .drop("count")
    )
    return work.stage(
        postings.where(F.col("reach") * denominator >= F.col("size") * numerator)
    ).rows


def find_hub_pairs(
    prefix_index: DataFrame, components: Materialized, work: Workspace
) -> DataFrame:
    """Pair each set with one *hub*: a set in another component that has the fewest unshared shingles.

    Among edited copies, the hub is the original, which is often the only match for a heavily edited copy.
    """
    members = work.stage(
        with_components(prefix_index, components, "doc_id", "component_id")
    ).rows
    hub_score = F.struct(F.col("reach") / F.col("size"), "doc_id")
    hubs = members.groupBy("shingle").agg(
        F.max_by(F.struct(*_MEMBER_COLUMNS), hub_score).alias("other")
    )
    pair_counts = (
        _filter_candidate_pairs(skew_aware_join(members, work.stage(hubs), ["shingle"]))
        .groupBy("first_id", "second_id")
        .count()
    )
    best_hub = F.max_by("first_id", F.struct("count", "first_id")).alias("first_id")
    return (
        pair_counts.groupBy("second_id").agg(best_hub).select("first_id", "second_id")
    )


def find_cross_component_pairs(
    prefix_index: DataFrame, components: Materialized, work: Workspace
) -> DataFrame:
    """Return all pairs from different components that pass the prefix filter.

    For each shingle, one side of the join is restricted to sets outside its largest component. Sets inside that
    component are therefore never paired with each other, regardless of its size.
    """
    members = work.stage(
        with_components(prefix_index, components, "doc_id", "component_id")
    ).rows
    cross_component_shingles = (
        members.groupBy("shingle", "component_id")
        .agg(F.count(F.lit(1)).alias("n_sets"), F.min("size").alias("least_size"))
        .groupBy("shingle")
        .agg(
            F.max_by("component_id", F.struct("n_sets", "component_id")).alias(
                "largest"
            ),
            F.min("least_size").alias("least_size"),
            F.count(F.lit(1)).alias("n_components"),
        )
        .where("n_components > 1")
    )
    candidates = work.stage(
        skew_aware_join(
            members, work.stage(cross_component_shingles), ["shingle"]
        ).where("reach >= least_size")
    ).rows
    is_outside_largest = F.col("component_id") != F.col("largest")
    probes = work.stage(
        candidates.where(is_outside_largest).select(
            "shingle", F.struct(*_MEMBER_COLUMNS).alias("other")
        )
    )
    pairs = skew_aware_join(candidates, probes, ["shingle"]).where(
        ~is_outside_largest | (F.col("other.doc_id") < F.col("doc_id"))
    )
    return _filter_candidate_pairs(pairs).distinct()


def _filter_candidate_pairs(pairs: DataFrame) -> DataFrame:
    candidates = pairs.where(
        "component_id != other.component_id AND size <= other.reach AND other.size <= reach"
    )
    return candidates.select(
        F.col("other.doc_id").alias("first_id"), F.col("doc_id").alias("second_id")
    )
