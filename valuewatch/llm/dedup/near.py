"""Near-duplicate detection: generate candidates with an LSH forest, verify them on full shingle sets, then cluster."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuewatch.llm.common.arrays import to_list_array
from valuewatch.llm.common.batches import Columns, map_texts
from valuewatch.llm.common.components import connected_components, with_components
from valuewatch.llm.common.documents import select_document_bytes, exclude_documents
from valuewatch.llm.dedup import prefix_filter
from valuewatch.llm.dedup.lsh_forest import LSHForest
from valuewatch.llm.dedup.shingles import to_exact_threshold, compute_shingle_sets
from valuewatch.operators.execution import (
    Materialized,
    Workspace,
    repartition_for_compute,
    stage,
)
from valuewatch.operators.joins import size_aware_join, skew_aware_join, salted_join

_INITIAL_NEIGHBOURS = 2
_SHINGLE_SETS_SCHEMA = "doc_id long, shingles array<long>"
_SIGNATURES_SCHEMA = "doc_id long, n_shingles long, digest binary, roots array<long>, branches array<long>"


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Cluster documents by linking pairs whose word shingle sets have a Jaccard similarity of at least `similarity`.

    Texts are split on ASCII whitespace, with A-Z lowercased. Returns one row per document: `doc_id`, `n_shingles`,
    `component_id` (the smallest ID in its connected component) and `kept` (whether the two IDs are equal). A text with
    fewer than `shingle_words` words forms one shingle. Null, empty and blank texts have no shingles and never match.
    Empty input yields no rows; see `deduplicate_by_doc_id` for missing and duplicate IDs.

    Identical shingle sets are indexed only once. Every edge is verified on the full sets, and every pair that shares a
    root in any tree is either clustered together or ruled out, so only pairs that share no root can be missed.
    """
    texts = select_document_bytes(docs)
    threshold = to_exact_threshold(similarity)
    with Workspace(docs.sparkSession) as workspace:
        signatures = workspace.stage(
            map_texts(
                repartition_for_compute(texts),
                partial(_compute_signatures, shingle_words, forest),
                _SIGNATURES_SCHEMA,
            )
        ).rows
        path_aggs = (F.first(name).alias(name) for name in ("roots", "branches"))
        by_digest = signatures.where("n_shingles > 0").groupBy("digest")
        representatives = workspace.stage(
            by_digest.agg(F.min("doc_id").alias("doc_id"), *path_aggs)
        )
        leaves = forest.plant(representatives.rows, workspace).rows
        workspace.release_shuffles()

        candidate_texts = size_aware_join(
            texts,
            workspace.stage(leaves.select("doc_id").distinct()),
            ["doc_id"],
            "left_semi",
        )
        shingle_sets = workspace.stage(
            map_texts(
                candidate_texts,
                partial(_build_shingle_set_columns, shingle_words),
                _SHINGLE_SETS_SCHEMA,
            )
        )
        components = _PairVerifier(shingle_sets.rows, threshold, workspace).link_forest(
            forest, leaves
        )

        representative_ids = workspace.stage(
            representatives.rows.select("digest", F.col("doc_id").alias("first_copy"))
        )
        all_docs = skew_aware_join(
            signatures.select("doc_id", "n_shingles", "digest"),
            representative_ids,
            ["digest"],
            "left",
        )
        all_docs = all_docs.withColumn("first_copy", F.coalesce("first_copy", "doc_id"))
        clustered_docs = with_components(
            all_docs, components, "first_copy", "component_id"
        )
        is_kept = (F.col("doc_id") == F.col("component_id")).alias("kept")
        return stage(
            clustered_docs.select("doc_id", "n_shingles", "component_id", is_kept)
        ).rows


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest ID in each `near_duplicates` cluster, preserving all columns."""
    return exclude_documents(
        docs, near_duplicates(docs, shingle_words, similarity).where(~F.col("kept"))
    )


@dataclass(frozen=True)
class _PairVerifier:
    """Verifies candidate pairs against their full shingle `sets`."""

    sets: DataFrame
    threshold: Fraction
    work: Workspace

    def link_forest(self, forest: LSHForest, leaves: DataFrame) -> Materialized:
        """Compute the connected components of the leaves. Each round skips pairs that are already connected.

        Each document's top-ranked neighbours are verified first, which resolves most clusters, followed by the rest.
        In oversized buckets, where not all leaves are paired, prefix filtering finds every pair that could still match.
        """
        workspace = self.work
        rank = F.row_number().over(
            Window.partitionBy("second_id").orderBy(F.desc("evidence"), "first_id")
        )
        ranked = workspace.stage(
            forest.neighbours(leaves).withColumn("is_best", rank <= _INITIAL_NEIGHBOURS)
        ).rows
        components = self._extend(None, ranked.where("is_best"))

        oversized_bucket_docs = workspace.stage(forest.crowded(leaves))
        remaining_pairs = _filter_cross_component_pairs(
            _exclude_pairs_within(ranked.where("NOT is_best"), oversized_bucket_docs),
            components,
        )
        if not oversized_bucket_docs.n_rows:
            return self._extend(components, remaining_pairs)
        prefix_index = prefix_filter.build_prefix_index(
            size_aware_join(self.sets, oversized_bucket_docs, ["doc_id"], "left_semi"),
            self.threshold,
            workspace,
        )
        components = self._extend(
            components,
            remaining_pairs.union(
                prefix_filter.find_hub_pairs(prefix_index, components, workspace)
            ),
        )
        return self._extend(
            components,
            prefix_filter.find_cross_component_pairs(
                prefix_index, components, workspace
            ),
        )

    def _extend(
        self, components: Materialized | None, candidates: DataFrame
    ) -> Materialized:
        """Verify the candidate pairs and merge the matches into the components. Only `first_id` may be skewed."""
        pairs = self.work.stage(candidates.select("first_id", "second_id"))
        if components and not pairs.n_rows:
            return components

        def get_shingle_sets(side: str) -> DataFrame:
            ids = pairs.narrowed(lambda df: df.select(f"{side}_id"))
            return size_aware_join(
                self.sets.toDF(f"{side}_id", side), ids, [f"{side}_id"], "left_semi"
            )

        pairs_with_sets = salted_join(
            pairs.rows, get_shingle_sets("first"), ["first_id"], "left"
        ).join(get_shingle_sets("second"), "second_id")
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        overlap = F.size(F.array_intersect("first", "second")).cast("long")
        is_similar = (
            overlap * (numerator + denominator)
            >= (F.size("first").cast("long") + F.size("second")) * numerator
        )
        verified_pairs = pairs_with_sets.where(is_similar).select(
            "first_id", "second_id"
        )
        edges = self.work.stage(
            verified_pairs.union(components.rows) if components else verified_pairs
        )
        self.work.release_shuffles()
        return connected_components(edges, self.work)


def _exclude_pairs_within(pairs: DataFrame, ids: Materialized) -> DataFrame:
    """Drop pairs whose documents are both in `ids`."""
    for side in ("first", "second"):
        flagged_ids = ids.widened(
            ids.rows.select(
                F.col("doc_id").alias(f"{side}_id"), F.lit(True).alias(f"{side}_inside")
            )
        )
        pairs = size_aware_join(pairs, flagged_ids, [f"{side}_id"], "left")
    return pairs.where("first_inside IS NULL OR second_inside IS NULL")


def _filter_cross_component_pairs(
    pairs: DataFrame, components: Materialized
) -> DataFrame:
    """Keep pairs whose documents are in different components."""
    for side in ("first", "second"):
        pairs = with_components(pairs, components, f"{side}_id", f"{side}_component")
    return pairs.where("first_component != second_component").select(
        "first_id", "second_id"
    )


def _compute_signatures(
    shingle_words: int, forest: LSHForest, batch: pa.RecordBatch
) -> Columns:
    shingles, offsets = compute_shingle_sets(batch["text"], shingle_words)
    roots, branches = forest.paths(shingles, offsets)
    path_offsets = np.arange(len(offsets)) * forest.n_trees
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": np.diff(offsets),
        "digest": [
            xxhash.xxh3_128_digest(shingles[start:end].tobytes())
            for start, end in pairwise(offsets.tolist())
        ],
        "roots": to_list_array(roots.ravel(), path_offsets),
        "branches": to_list_array(branches.ravel(), path_offsets),
    }


def _build_shingle_set_columns(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    shingles, offsets = compute_shingle_sets(batch["text"], shingle_words)
    return {
        "doc_id": batch["doc_id"],
        "shingles": to_list_array(shingles.view(np.int64), offsets),
    }
