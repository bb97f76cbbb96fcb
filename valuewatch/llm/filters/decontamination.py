"""Benchmark contamination detection using a positional index, implemented entirely in Spark SQL."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuewatch.llm.common.documents import text_or_empty, exclude_documents
from valuewatch.llm.common.spans import sum_span_lengths, merge_spans, collect_spans
from valuewatch.llm.filters.positional_index import PositionalIndex, extract_terms
from valuewatch.operators.execution import Workspace, stage
from valuewatch.operators.joins import skew_aware_join


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_overlap: float = 0.05,
) -> DataFrame:
    """Measure each document's n-gram overlap with the benchmark items (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter. A document word is
    matched if it falls within any occurrence of a window. Returns one row per document: `doc_id`, `n_words`, `n_hit`,
    `spans` (the matched word ranges), `item_ids` (sorted) and `contaminated` (the fraction of matched words is non-zero
    and at least `min_overlap`).

    In both tables, null and empty texts count as zero words, like any text without tokens. Duplicate items count once,
    and an item with a null id still matches but is omitted from `item_ids`. An empty benchmark matches nothing, and an
    empty corpus returns no rows; see `deduplicate_by_doc_id` for missing and duplicate ids.
    """
    threshold = Fraction(min_overlap).limit_denominator(10_000)
    with Workspace(docs.sparkSession) as workspace:
        windows = workspace.stage(
            _extract_benchmark_windows(benchmark, window_words).distinct()
        ).rows
        with_ids = (
            windows.select("terms")
            .distinct()
            .withColumn("phrase_id", F.monotonically_increasing_id())
        )
        phrases = workspace.stage(with_ids).rows
        index = PositionalIndex.build(
            docs, workspace.new_path(), phrases.select(F.explode("terms").alias("term"))
        )
        matches = index.search(phrases)

        hits = (
            merge_spans(matches)
            .groupBy("doc_id")
            .agg(sum_span_lengths().alias("n_hit"), collect_spans().alias("spans"))
        )
        phrase_items = workspace.stage(
            windows.join(phrases, "terms").select("phrase_id", "item_id")
        )
        matched_items = skew_aware_join(
            matches.select("doc_id", "phrase_id").distinct(),
            phrase_items,
            ["phrase_id"],
        )
        matched_items = matched_items.groupBy("doc_id").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        n_hit = F.zeroifnull("n_hit")
        joined = (
            index.lengths()
            .join(hits, "doc_id", "left")
            .join(matched_items, "doc_id", "left")
        )
        result = joined.select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            (
                (n_hit > 0)
                & (
                    n_hit * threshold.denominator
                    >= F.col("n_words") * threshold.numerator
                )
            ).alias("contaminated"),
        )
        return stage(result).rows


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_overlap: float = 0.05,
) -> DataFrame:
    """Drop documents flagged by `measure_contamination`, preserving all input columns."""
    return exclude_documents(
        docs,
        measure_contamination(docs, benchmark, window_words, min_overlap).where(
            "contaminated"
        ),
    )


def _extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        "item_id", extract_terms(text_or_empty()).alias("words")
    ).where(F.size("words") > 0)
    window_starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    exploded = items.withColumn("first", F.explode(window_starts))
    return exploded.select(
        "item_id", F.slice("words", F.col("first"), window_words).alias("terms")
    )
