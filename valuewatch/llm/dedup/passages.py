"""Passage-level deduplication: remove exact and near duplicates of earlier text."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuewatch.errors import InvalidInputError
from valuewatch.llm.common import arrays
from valuewatch.llm.common.arrays import (
    counts_to_offsets,
    run_start_mask,
    concat_ranges,
    counts_to_row_indices,
    positions_to_row_indices,
)
from valuewatch.llm.common.batches import (
    Batches,
    Columns,
    rebatch_by_size,
    map_partitions,
    map_texts,
    rebatch_by_key,
)
from valuewatch.llm.common.documents import select_document_bytes
from valuewatch.llm.common.firsts import OCCURRENCE, map_with_first_occurrence
from valuewatch.llm.common.packs import from_records, pack, to_records, unpack
from valuewatch.llm.common.spans import SPANS_TYPE, remove_spans, merge_span_arrays
from valuewatch.llm.common.words import WordBatch, hash_ngrams_unmixed, hash_ngrams
from valuewatch.llm.dedup.compact_windows import compute_band_signatures
from valuewatch.llm.dedup.passage_index import find_candidate_pairs
from valuewatch.llm.dedup.shingles import to_exact_threshold
from valuewatch.operators.execution import Workspace, repartition_for_compute, stage
from valuewatch.operators.joins import (
    size_aware_join,
    skew_aware_join,
    prefilter_by_keys,
    salted_join,
)

_BLOCK_PASSAGES = 128
_WORD_BYTES = 4
_TEXT_BYTES_PER_WORD = 6
# Size of the first tier of fallback sources, and the growth factor for each later tier until sources are exhausted.
_FIRST_HOLDERS, _HOLDER_GROWTH = 4, 16
_TIER_ENDS = [_FIRST_HOLDERS * _HOLDER_GROWTH**tier for tier in range(8)]
# A tile is one page (PAGE_HOLDERS sources per width; must be a tier boundary) plus about TILE_PASSAGES passages.
PAGE_HOLDERS, TILE_PASSAGES = _TIER_ENDS[2], 1024
_NO_TIER = -1
_EXCERPT_WORDS_AT_ONCE = 1 << 19
# Passages starting at words [start, end) of `doc_id` are compared with those offset by `shift` words in `source_id`.
_STRETCH = "doc_id long, start long, end long, source_id long, shift long"
_POSTING = np.dtype([*OCCURRENCE, ("is_needed", "?"), ("is_open", "?")])
_ENDS = ["first", "last"]
_MAY_BE_SOURCE = "width <= widest AND (source_id < doc_id OR (source_id = doc_id AND source_start < start))"


@dataclass(frozen=True)
class PassageMatchConfig:
    """Match criteria and MinHash LSH parameters for passage deduplication.

    A passage is any `min_words` consecutive words. Two passages match if they have the same first and last shingles
    and the Jaccard similarity of their aligned shingles is at least `similarity`. They become a candidate pair if all
    `band_hashes` MinHash values agree in any of `n_bands` bands. With the defaults, this happens with probability 0.95
    at a similarity of 0.8.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    n_bands: int = 3
    band_hashes: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise InvalidInputError(
                "A passage must hold at least one shingle of at least one word."
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1

    @cached_property
    def slack(self) -> int:
        """The maximum offset, in words, by which insertions or deletions can shift a shingle in a matching passage."""
        return math.floor(self.width * (1 / to_exact_threshold(self.similarity) - 1))

    @property
    def least_width(self) -> int:
        """The minimum number of shingles in a matching source."""
        return math.ceil(self.width * to_exact_threshold(self.similarity))

    @property
    def moves(self) -> list[int]:
        """The allowed shingle offsets, in words, sorted by absolute value."""
        return sorted(range(-self.slack, self.slack + 1), key=abs)

    @property
    def width_type(self) -> np.dtype:
        """The smallest dtype that can hold the shingle count of any matching source."""
        return np.min_scalar_type(self.width + self.slack)

    def widest(self, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum width of a source that can match a passage when they share `overlap` shingles."""
        threshold = to_exact_threshold(self.similarity)
        return (
            overlap
            + overlap * threshold.denominator // threshold.numerator
            - self.width
        )

    def is_similar(self, overlap: np.ndarray, source_width: np.ndarray) -> np.ndarray:
        """Return whether sharing `overlap` shingles with a source of `source_width` shingles meets the threshold."""
        return source_width <= self.widest(np.minimum(overlap, source_width))


def remove_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove passages that duplicate text in a document with a smaller ID or earlier in the same document.

    Words are split on ASCII whitespace, and A-Z is lowercased. All exact duplicates are found. A near duplicate is
    found if it shares a signature with its source, regardless of which other passages share that signature.

    Returns one row per document: `doc_id`, `n_words`, `n_removed` (removed word count), `n_repeated` (words removed or
    duplicated by later text), `spans` (removed word ranges, in order), `source_ids` (their source documents) and `text`
    (the remaining text). Nothing is removed from null, empty or short texts; null becomes an empty string. Empty input
    returns no rows. See `deduplicate_by_doc_id` for missing and duplicate IDs.
    """
    texts = select_document_bytes(docs)
    with Workspace(docs.sparkSession) as work:
        doc_summaries = stage(
            _summarize_repeats(_find_repeated_spans(texts, rule, work))
        )
    count_fields = "n_words long, n_removed long, n_repeated long"
    schema = f"doc_id long, {count_fields}, spans {SPANS_TYPE}, source_ids array<long>, text binary"
    deduplicated = map_texts(
        size_aware_join(texts, doc_summaries, ["doc_id"], "left"),
        _remove_word_spans,
        schema,
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _find_repeated_spans(
    texts: DataFrame, rule: PassageMatchConfig, work: Workspace
) -> DataFrame:
    """Return word spans that duplicate the text offset by `shift` words in `source_id`.

    Each passage is verified against the first occurrence of each of its signatures, which avoids an all-pairs
    comparison of duplicates. Passages that fail, for example because the first occurrence only partially overlaps,
    fall back to the other occurrences.
    """
    n_words = (
        texts.agg(F.sum(F.length("text"))).first()[0] or 0
    ) / _TEXT_BYTES_PER_WORD
    candidates = _find_candidate_spans(texts, n_words, rule, work)
    matches = _verify_candidates(candidates, texts, rule, work)
    for fallback_matches in _find_fallback_matches(
        candidates, matches, texts, n_words, rule, work
    ):
        matches = matches.union(fallback_matches)
    return matches.withColumn("end", F.col("end") + rule.min_words - 1)


def _find_candidate_spans(
    texts: DataFrame, n_words: float, rule: PassageMatchConfig, work: Workspace
) -> DataFrame:
    """Pair spans of passages with the first occurrence of each of their signatures. `n_words` is an estimate."""
    record_dtype = np.dtype(
        [*OCCURRENCE, ("before", rule.width_type), ("n_passages", rule.width_type)]
    )
    n_windows = n_words * rule.n_bands * min(2 * rule.band_hashes / rule.width, 1)
    signature_fn = partial(_compute_passage_signatures, rule, record_dtype)
    candidates = work.stage(
        map_with_first_occurrence(
            repartition_for_compute(texts),
            signature_fn,
            record_dtype,
            n_windows,
            _merge_candidate_windows,
            _STRETCH,
        )
    ).rows
    work.release_shuffles()
    return candidates


def _merge_candidate_windows(windows: np.ndarray) -> Iterator[Columns]:
    """Merge windows into candidate spans, excluding the first occurrence of each signature."""
    windows = windows.compress(_is_after_first_occurrence(windows))
    position = windows["position"].astype(np.int64)
    start = position - windows["before"]
    shift = windows["source_position"] - position
    end = start + windows["n_passages"]
    yield merge_span_arrays(
        start,
        end,
        doc_id=windows["doc_id"],
        source_id=windows["source_id"],
        shift=shift,
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, rule: PassageMatchConfig, work: Workspace
) -> DataFrame:
    """Return the subranges of the materialized candidate spans whose passages match their source."""
    with Workspace(texts.sparkSession) as scratch:
        hashed_pairs = _with_word_hashes(candidates, texts, rule, scratch)
        return work.stage(
            map_partitions(hashed_pairs, partial(_verify_batches, rule), _STRETCH)
        ).rows


def _find_fallback_matches(
    candidates: DataFrame,
    verified: DataFrame,
    texts: DataFrame,
    n_words: float,
    rule: PassageMatchConfig,
    work: Workspace,
) -> Iterator[DataFrame]:
    """Yield spans of still-unmatched passages that duplicate any earlier text in the postings.

    Each passage is searched until it matches or runs out of sources. A source must have the same first and last
    shingles, and enough of the passage's shingles must occur earlier to match a source of that width. This avoids an
    all-pairs comparison for frequent lines and templates. To avoid one for edited copies of a text too, passages are
    joined to whole pages of sources, which are searched by their rarest shingles.
    """
    with Workspace(texts.sparkSession) as scratch:
        postings = _build_postings(candidates, verified, texts, n_words, rule, scratch)
        scratch.release_shuffles()
        schema = "first long, last long, doc_id long, start long, widest int"
        passages = work.stage(
            map_partitions(postings, partial(_find_candidate_passages, rule), schema)
        )
        if not passages.n_rows:
            return
        sources = work.stage(
            _paginate_sources(
                _find_candidate_sources(postings, passages.rows, rule, scratch), rule
            ),
            last_page=F.max("page"),
        )

    unmatched = passages.rows
    first_page = 0
    n_pages = 1
    while sources.n_rows and first_page <= sources.metrics["last_page"]:
        with Workspace(texts.sparkSession) as scratch:
            page_sources = sources.rows.where(
                F.col("page").between(first_page, n_pages - 1)
            )
            page_requests = work.stage(
                _join_source_pages(unmatched, page_sources, scratch)
            )
            if not page_requests.n_rows:
                return
            tiles = _build_tiles(page_requests.rows, page_sources, texts, rule, scratch)
            matches = work.stage(
                map_partitions(tiles, partial(_search_tiles, rule), _STRETCH)
            ).rows
        yield matches
        # Sources on later pages are later and no narrower, so any passage that needs them also requested `first_page`.
        unmatched = page_requests.rows.where(F.col("page") == first_page).join(
            matches, ["doc_id", "start"], "left_anti"
        )
        unmatched = unmatched.drop("page")
        first_page = n_pages
        n_pages = n_pages * _HOLDER_GROWTH


def _paginate_sources(sources: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Assign each source a `tier` and `page` from its rank among sources with the same boundary shingles and width.

    In repetitive text, sources of many widths start at the same position. Each position is emitted once per tier and
    page, with its minimum width.
    """
    sorted_sources = sources.repartition(*_ENDS).sortWithinPartitions(
        *_ENDS, "source_id", "source_start"
    )
    schema = "first long, last long, page long, tier int, source_id long, source_start long, width int"
    return map_partitions(
        sorted_sources.drop("width"), partial(_assign_pages, rule, PAGE_HOLDERS), schema
    )


def _assign_pages(
    rule: PassageMatchConfig, page_holders: int, batches: Batches
) -> Iterator[Columns]:
    for batch, rows, widths, ranks in _rank_sources(rule, batches):
        tier = np.searchsorted(_TIER_ENDS, ranks, side="right")
        page = ranks // page_holders
        # Tier and page are both non-decreasing in rank, so their sum uniquely identifies the pair.
        _, min_width_idx = np.unique((rows << 32) + tier + page, return_index=True)
        source_columns = {
            name: batch[name].take(rows[min_width_idx])
            for name in (*_ENDS, "source_id", "source_start")
        }
        yield {
            **source_columns,
            "page": page[min_width_idx],
            "tier": tier[min_width_idx],
            "width": widths[min_width_idx],
        }


def _rank_sources(
    rule: PassageMatchConfig, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each sorted batch with its sources' row indices, widths and zero-based ranks per (first, last, width)."""
    prev_key = None
    running_counts = np.zeros(rule.width + rule.slack + 1, np.int64)
    for batch in filter(len, batches):
        first, last, max_width = (batch[name].to_numpy() for name in (*_ENDS, "widest"))
        widths, bounds = arrays.from_binary(batch["widths"], rule.width_type)
        rows = counts_to_row_indices(np.diff(bounds))
        within_limit = widths <= max_width[rows]
        rows = rows[within_limit]
        widths = widths[within_limit]
        group = np.cumsum(run_start_mask(first, last))[rows]
        width_order = np.argsort(widths, kind="stable")
        counts = np.diff(
            np.flatnonzero(run_start_mask(widths[width_order], group[width_order])),
            append=len(rows),
        )
        continues_group = (group == 1) & ((first[0], last[0]) == prev_key)
        ranks = running_counts[widths] * continues_group
        ranks[width_order] += concat_ranges(0, counts)
        running_counts = running_counts * continues_group[-1] + np.bincount(
            widths[group == group[-1]], minlength=len(running_counts)
        )
        prev_key = first[-1], last[-1]
        yield batch, rows, widths, ranks


def _join_source_pages(
    passages: DataFrame, sources: DataFrame, work: Workspace
) -> DataFrame:
    """Join each passage to every `page` that starts before it and has a source within its width limit."""
    earliest = F.min(F.struct("source_id", "source_start")).alias("earliest")
    pages = sources.groupBy(*_ENDS, "page").agg(F.min("width").alias("width"), earliest)
    pages = work.stage(pages.select(*_ENDS, "page", "width", "earliest.*"))
    return (
        skew_aware_join(passages, pages, _ENDS)
        .where(_MAY_BE_SOURCE)
        .select(*passages.columns, "page")
    )


def _build_tiles(
    passages: DataFrame,
    sources: DataFrame,
    texts: DataFrame,
    rule: PassageMatchConfig,
    work: Workspace,
) -> DataFrame:
    """Return passages and sources with their `words`, sorted by `tile`. Heavily requested pages are replicated.

    Passage rows have no tier, and their `width` is the maximum source width they can match. In source rows, `start`
    and `words` are padded by the slack.
    """
    keys, start = [*_ENDS, "page"], F.col("start")
    tile = F.xxhash64(*keys, "slice").alias("tile")
    slice_counts = work.stage(
        passages.groupBy(keys).agg(
            F.ceil(F.count(F.lit(1)) / TILE_PASSAGES).alias("n_slices")
        )
    )
    passage_df = skew_aware_join(passages, slice_counts, keys).withColumn(
        "slice", F.pmod(F.xxhash64("doc_id", "start"), "n_slices")
    )
    passage_df = passage_df.withColumns(
        {"end": start + 1, "tier": F.lit(_NO_TIER), "width": F.col("widest")}
    )
    source_df = skew_aware_join(sources, slice_counts, keys).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
    )
    source_df = source_df.withColumnsRenamed(
        {"source_id": "doc_id", "source_start": "start"}
    )
    source_df = source_df.withColumns(
        {"start": start - rule.slack, "end": start + 1 + rule.slack}
    )
    request = F.struct("start", "end", tile, "tier", "width").alias("request")
    requests = passage_df.select("doc_id", request).union(
        source_df.select("doc_id", request)
    )
    schema = "tile long, doc_id long, start long, tier int, width int, words binary"
    excerpts = _read_excerpts(requests, texts, rule, schema, work)
    tiles = excerpts.repartition("tile").sortWithinPartitions("tile")
    return tiles.withColumn("wording", F.xxhash64("tile", "doc_id", "width", "words"))


def _search_tiles(rule: PassageMatchConfig, batches: Batches) -> Iterator[Columns]:
    """Yield each passage's matching sources from the first tier that contains a match.

    When a `wording` hash repeats within a document, only its first source and last passage are compared with all the
    others. This marks the same words and reports the same sources as an all-pairs comparison.
    """
    for batch in rebatch_by_key(batches, "tile"):
        doc_id, start, tier, content_hash = (
            batch[name].to_numpy() for name in ("doc_id", "start", "tier", "wording")
        )
        order = np.lexsort((start, content_hash))
        is_unmatched = tier == _NO_TIER
        for tier_id in np.unique(tier[~is_unmatched]):
            passages = order[is_unmatched[order]]
            sources = order[tier[order] == tier_id]
            is_last = np.roll(run_start_mask(content_hash[passages]), -1)
            is_first = run_start_mask(content_hash[sources])
            for row_sets in (
                (passages, sources[is_first]),
                (passages[is_last], sources[~is_first]),
            ):
                for passage_idx, source_idx in _find_matching_pairs(
                    batch, *row_sets, rule
                ):
                    is_unmatched[passage_idx] = False
                    yield {
                        "doc_id": doc_id[passage_idx],
                        "start": start[passage_idx],
                        "end": start[passage_idx] + 1,
                        "source_id": doc_id[source_idx],
                        "shift": start[source_idx] + rule.slack - start[passage_idx],
                    }


def _find_matching_pairs(
    batch: pa.RecordBatch,
    passages: np.ndarray,
    sources: np.ndarray,
    rule: PassageMatchConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of (passage, earlier source) pairs within a tile that `_is_repeat` would accept.

    Comparing one byte per shingle prunes most pairs. Most remaining pairs share enough shingles at offset zero.
    """
    tile, doc_id, start, width = (
        batch[name].to_numpy() for name in ("tile", "doc_id", "start", "width")
    )
    passages, sources = (
        passages[np.isin(tile[passages], tile[sources])],
        sources[np.isin(tile[sources], tile[passages])],
    )
    if not len(passages):
        return
    shingles = _build_shingle_matrix(batch.take(passages), rule)
    source_shingles = _build_shingle_matrix(batch.take(sources), rule)
    last = np.take_along_axis(
        source_shingles, rule.slack + width[sources, None] - 1, axis=1
    )
    widths = rule.width + np.array(rule.moves)
    widths = widths[
        np.argmax(source_shingles[:, rule.slack + widths - 1] == last, axis=1)
    ]
    max_widths = rule.widest(np.arange(rule.width, rule.least_width - 1, -1))
    passage_bytes = shingles.astype(np.uint8)
    source_bytes = source_shingles.astype(np.uint8)
    for left, right in find_candidate_pairs(
        shingles, source_shingles, widths, max_widths
    ):
        passage_idx = passages[left]
        source_idx = sources[right]
        is_same_doc = doc_id[passage_idx] == doc_id[source_idx]
        distance = start[passage_idx] - start[source_idx] - rule.slack
        is_earlier = np.where(
            is_same_doc, distance > 0, doc_id[source_idx] < doc_id[passage_idx]
        )
        pair_idx = np.flatnonzero(
            is_earlier
            & (tile[passage_idx] == tile[source_idx])
            & (width[source_idx] <= width[passage_idx])
        )
        max_overlap = _count_common_shingles(
            passage_bytes.take(left[pair_idx], axis=0),
            source_bytes.take(right[pair_idx], axis=0),
            rule,
        )
        pair_idx = pair_idx[
            rule.is_similar(max_overlap, widths[right[pair_idx]])
            | (max_overlap == rule.width)
        ]
        left_shingles = shingles.take(left[pair_idx], axis=0)
        right_shingles = source_shingles.take(right[pair_idx], axis=0)
        source_width = widths[right[pair_idx]]
        overlap = np.count_nonzero(
            left_shingles == right_shingles[:, rule.slack :][:, : rule.width], axis=1
        )
        is_exact = overlap == rule.width
        is_within_slack = is_same_doc[pair_idx] & (distance[pair_idx] <= rule.slack)
        recheck_idx = np.flatnonzero(~rule.is_similar(overlap, source_width))
        overlap[recheck_idx] = _count_common_shingles(
            left_shingles[recheck_idx], right_shingles[recheck_idx], rule
        )
        pair_idx = pair_idx[
            is_exact | (rule.is_similar(overlap, source_width) & ~is_within_slack)
        ]
        if len(pair_idx):
            yield passage_idx[pair_idx], source_idx[pair_idx]


def _build_shingle_matrix(
    batch: pa.RecordBatch, rule: PassageMatchConfig
) -> np.ndarray:
    """Return one row of shingle hashes per equal-length excerpt, salted by tile so they differ across tiles."""
    words, bounds = arrays.from_binary(batch["words"], np.uint32)
    windows = sliding_window_view(
        hash_ngrams_unmixed(words, rule.shingle_words),
        bounds[1] - rule.shingle_words + 1,
    )
    return windows[:: bounds[1]] + batch["tile"].to_numpy().view(np.uint64)[:, None]


def _count_common_shingles(
    passages: np.ndarray, sources: np.ndarray, rule: PassageMatchConfig
) -> np.ndarray:
    """Count each passage's shingles that occur in the corresponding source row, allowing offsets up to the slack."""
    passage_shingles = passages.T.copy()
    source_shingles = sources.T.copy()
    match_masks = (
        passage_shingles == source_shingles[rule.slack + offset :][: rule.width]
        for offset in rule.moves
    )
    return (
        reduce(np.logical_or, match_masks)
        .sum(axis=0, dtype=rule.width_type)
        .astype(np.int64)
    )


def _build_postings(
    candidates: DataFrame,
    verified: DataFrame,
    texts: DataFrame,
    n_words: float,
    rule: PassageMatchConfig,
    work: Workspace,
) -> DataFrame:
    """Build postings for shingles that recur in and around the candidates (all but each signature's first occurrence).

    Each document's postings are packed together in position order. `is_open` marks shingles that start an unmatched
    candidate. `is_needed` marks shingles that lie in an unmatched candidate and also occur earlier. Shingles that
    occur only once are dropped because they cannot be a boundary of a duplicate or its source.
    """
    flagged_spans = candidates.withColumn("is_proven", F.lit(False)).unionByName(
        verified.withColumn("is_proven", F.lit(True))
    )
    doc_requests = _join_texts(
        flagged_spans.select(
            "doc_id", F.struct("start", "end", "is_proven").alias("request")
        ),
        texts,
        work,
    )
    extract_fn = partial(_extract_postings, rule)
    schema = "records binary"
    return work.stage(
        map_with_first_occurrence(
            doc_requests,
            extract_fn,
            _POSTING,
            n_words,
            _pack_postings_by_document,
            schema,
        )
    ).rows


def _join_texts(requests: DataFrame, texts: DataFrame, work: Workspace) -> DataFrame:
    """Collect each document's `request` rows into a `requests` array and join its `text`."""
    doc_ids = work.stage(requests.select("doc_id").distinct())
    requests_by_doc = requests.groupBy("doc_id").agg(
        F.collect_list("request").alias("requests")
    )
    return size_aware_join(texts, doc_ids, ["doc_id"], "left_semi").join(
        requests_by_doc.hint("merge"), "doc_id"
    )


def _extract_postings(rule: PassageMatchConfig, batch: pa.RecordBatch) -> np.ndarray:
    words = WordBatch.split(batch["text"])
    spans = batch["requests"]
    shingles = hash_ngrams(words.hashes(), rule.shingle_words)
    bounds = words.bounds
    rows = counts_to_row_indices(spans.value_lengths().to_numpy())
    interval_mask = partial(_inside, len(shingles))
    start, end, is_verified = (
        field.to_numpy(zero_copy_only=False) for field in spans.flatten().flatten()
    )
    doc_start = bounds[rows]
    doc_end = bounds[rows + 1] - rule.shingle_words + 1
    start, end = doc_start + start, doc_start + end
    is_open = interval_mask(start, end) & ~interval_mask(
        start[is_verified], end[is_verified]
    )
    is_needed = interval_mask(
        np.flatnonzero(is_open), np.flatnonzero(is_open) + rule.width
    )
    padded_spans = np.maximum(start - rule.slack, doc_start), np.minimum(
        end + rule.width - 1 + rule.slack, doc_end
    )
    positions = np.flatnonzero(interval_mask(*padded_spans))
    doc_idx = positions_to_row_indices(bounds, positions)
    return to_records(
        _POSTING,
        key=shingles[positions].view(np.int64),
        doc_id=batch["doc_id"].to_numpy()[doc_idx],
        position=positions - bounds[doc_idx],
        is_needed=is_needed[positions],
        is_open=is_open[positions],
    )


def _pack_postings_by_document(recurring: np.ndarray) -> Iterator[Columns]:
    columns = from_records(recurring) | {
        "is_needed": recurring["is_needed"] & _is_after_first_occurrence(recurring)
    }
    postings = to_records(_POSTING, **columns)
    doc_id = postings["doc_id"].copy()
    postings = postings.take(
        np.argsort(
            (np.searchsorted(np.unique(doc_id), doc_id) << 32) + postings["position"]
        )
    )
    return pack(postings, postings["doc_id"])


def _unpack_postings(batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches, "records"):
        postings, _ = unpack(batch, _POSTING)
        yield {
            "shingle": postings["key"].copy(),
            "doc_id": postings["doc_id"].copy(),
            "position": postings["position"].copy(),
        }


def _inside(count: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `count` marking the positions covered by any interval."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=count + 1)
            - np.bincount(ends, minlength=count + 1)
        )[:count]
        > 0
    )


def _partition_by_document(rows: DataFrame) -> DataFrame:
    """Repartition and sort by `doc_id`.

    Spark sorts much faster on one numeric key than on two, so sorting within a document is left to NumPy.
    """
    return rows.repartition("doc_id").sortWithinPartitions("doc_id")


def _iter_sorted_postings(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield sorted postings for complete documents, along with their sort keys.

    The keys preserve distances within a document and leave large gaps between documents.
    """
    for batch in rebatch_by_key(batches, "doc_id"):
        position_keys = (
            np.cumsum(run_start_mask(batch["doc_id"].to_numpy())) << 32
        ) + batch["position"].to_numpy()
        order = np.argsort(position_keys)
        yield batch.take(order), position_keys[order]


def _find_candidate_passages(
    rule: PassageMatchConfig, batches: Batches
) -> Iterator[Columns]:
    """Yield unmatched passages with enough previously seen shingles to match, and their source width limit `widest`."""
    for batch in rebatch_by_size(batches, "records"):
        postings, _ = unpack(batch, _POSTING)
        seen = postings.compress(postings["is_needed"])
        position_keys = (np.cumsum(run_start_mask(seen["doc_id"])) << 32) + seen[
            "position"
        ]
        first = np.flatnonzero(seen["is_open"])
        last = positions_to_row_indices(
            position_keys, position_keys[first] + rule.width - 1
        )
        max_width = rule.widest(last - first + 1)
        is_candidate = (
            position_keys[last] - position_keys[first] == rule.width - 1
        ) & (max_width >= rule.least_width)
        first = first[is_candidate]
        last = last[is_candidate]
        yield {
            "first": seen["key"][first],
            "last": seen["key"][last],
            "doc_id": seen["doc_id"][first],
            "start": seen["position"][first],
            "widest": max_width[is_candidate],
        }


def _find_candidate_sources(
    postings: DataFrame, passages: DataFrame, rule: PassageMatchConfig, work: Workspace
) -> DataFrame:
    """Return the start positions and `widths` of spans bounded by a passage's `first` and `last` shingles.

    Spans that follow every passage with those boundary shingles, or exceed their `widest` limit, cannot be sources.
    """
    boundaries = passages.groupBy(_ENDS).agg(
        F.expr("max(struct(doc_id, start)) AS latest"), F.max("widest").alias("widest")
    )
    boundaries = work.stage(boundaries.select(*_ENDS, "latest.*", "widest"))
    shingle_roles = boundaries.rows.select(
        "*", F.posexplode(F.array(*_ENDS)).alias("role", "shingle")
    ).groupBy("shingle")
    shingle_roles = shingle_roles.agg(
        F.expr(
            "max(struct(doc_id, start AS position)) FILTER (WHERE role = 0) AS first_until"
        ),
        F.expr(
            "max(struct(doc_id, start + widest - 1 AS position)) FILTER (WHERE role = 1) AS last_until"
        ),
        F.expr(
            "bit_or(shiftleft(1L, int(last & 63))) FILTER (WHERE role = 0) AS last_bits"
        ),
    )
    position_key = F.struct("doc_id", F.col("position").cast("long").alias("position"))
    role_flags = (
        F.coalesce(position_key < F.col(f"{role}_until"), F.lit(False)).alias(
            f"is_{role}"
        )
        for role in _ENDS
    )
    shingle_roles = work.stage(shingle_roles)
    unpacked = map_partitions(
        postings, _unpack_postings, "shingle long, doc_id long, position int"
    )
    boundary_postings = skew_aware_join(
        prefilter_by_keys(unpacked, shingle_roles, "shingle"),
        shingle_roles,
        ["shingle"],
    )
    boundary_postings = boundary_postings.select(
        "shingle", "doc_id", "position", "last_bits", *role_flags
    ).where("is_first OR is_last")
    schema = "first long, last long, source_id long, source_start long, width int, widths binary"
    source_spans = map_partitions(
        _partition_by_document(boundary_postings),
        partial(_pair_boundary_shingles, rule),
        schema,
    )
    return (
        skew_aware_join(source_spans, boundaries, _ENDS)
        .where(_MAY_BE_SOURCE)
        .select(*source_spans.columns, "widest")
    )


def _pair_boundary_shingles(
    rule: PassageMatchConfig, batches: Batches
) -> Iterator[Columns]:
    """Pair each first shingle with the in-range last shingles whose low six bits index a set bit in its `last_bits`.

    Identical last shingles are grouped into one row, with their `widths` in ascending order and the minimum as `width`.
    """
    for batch, position_keys in _iter_sorted_postings(batches):
        shingles = batch["shingle"].to_numpy()
        last_bits = batch["last_bits"].fill_null(0).to_numpy()
        shingle_bits = 1 << (shingles & 63)
        shingle_ids = np.unique(shingles, return_inverse=True)[1]
        first_rows, last_rows = (
            np.flatnonzero(batch[name].to_numpy(zero_copy_only=False))
            for name in ("is_first", "is_last")
        )
        range_starts = np.searchsorted(
            position_keys[last_rows], position_keys[first_rows] + rule.least_width - 1
        )
        counts = (
            np.searchsorted(
                position_keys[last_rows],
                position_keys[first_rows] + rule.width + rule.slack,
            )
            - range_starts
        )
        for chunk in arrays.slice_by_size(counts, _EXCERPT_WORDS_AT_ONCE):
            first = np.repeat(first_rows[chunk], counts[chunk])
            last = last_rows[concat_ranges(range_starts[chunk], counts[chunk])]
            pair_idx = np.flatnonzero(last_bits[first] & shingle_bits[last])
            pair_idx = pair_idx[
                np.argsort(
                    (first[pair_idx] << 32) + shingle_ids[last[pair_idx]], kind="stable"
                )
            ]
            first, last = first[pair_idx], last[pair_idx]
            widths = position_keys[last] - position_keys[first] + 1
            group_starts = np.flatnonzero(run_start_mask(first, shingle_ids[last]))
            first = first[group_starts]
            last = last[group_starts]
            yield {
                "first": shingles[first],
                "last": shingles[last],
                "source_id": batch["doc_id"].take(first),
                "source_start": batch["position"].to_numpy()[first],
                "width": widths[group_starts],
                "widths": arrays.to_binary(
                    widths.astype(rule.width_type), np.append(group_starts, len(widths))
                ),
            }


def _compute_passage_signatures(
    rule: PassageMatchConfig, kind: np.dtype, batch: pa.RecordBatch
) -> np.ndarray:
    """Return each band signature with the position of its first MinHash and the range of passages that share it.

    The range covers `n_passages` passages, starting `before` words before that position.
    """
    words = WordBatch.split(batch["text"])
    shingles = hash_ngrams(words.hashes(), rule.shingle_words)
    bounds = words.bounds
    doc_start = bounds[:-1]
    doc_end = bounds[1:] - rule.shingle_words + 1

    def build_band_records(band: np.ndarray) -> np.ndarray:
        windows, signature = compute_band_signatures(
            shingles, doc_start, doc_end, rule.width, band
        )
        rows = counts_to_row_indices(np.diff(np.searchsorted(windows.start, bounds)))
        return to_records(
            kind,
            key=signature.view(np.int64),
            doc_id=batch["doc_id"].to_numpy()[rows],
            position=windows.centre - bounds[rows],
            before=windows.centre - windows.start,
            n_passages=windows.end - windows.start,
        )

    bands = arrays.odd_multipliers(rule.n_bands * rule.band_hashes).reshape(
        rule.n_bands, -1
    )
    return np.concatenate([build_band_records(band) for band in bands])


def _is_after_first_occurrence(records: np.ndarray) -> np.ndarray:
    """Return a mask of the records that are not the first occurrence of their key."""
    return (records["source_id"] != records["doc_id"]) | (
        records["source_position"] != records["position"]
    )


def _with_word_hashes(
    candidates: DataFrame, texts: DataFrame, rule: PassageMatchConfig, work: Workspace
) -> DataFrame:
    """Split candidates at source block boundaries and add the word hashes of both sides as `words` and `source`.

    Each source block is read once, regardless of how many duplicates it has.
    """
    block_size = _BLOCK_PASSAGES
    shift = F.col("shift")
    blocks = F.sequence(
        F.floor((F.col("start") + shift) / block_size),
        F.floor((F.col("end") - 1 + shift) / block_size),
    )
    block_start = F.col("block") * block_size
    candidate_blocks = candidates.withColumn("block", F.explode(blocks)).withColumns(
        {
            "start": F.greatest("start", block_start - shift),
            "end": F.least("end", block_start + block_size - shift),
        }
    )
    sources = candidate_blocks.select(
        F.col("source_id").alias("doc_id"), "block"
    ).distinct()
    sources = sources.withColumns(
        {
            "start": block_start - rule.slack,
            "end": block_start + block_size + rule.slack,
        }
    )
    request = F.struct("start", "end", "source_id", "shift", "block").alias("request")
    requests = candidate_blocks.unionByName(sources, allowMissingColumns=True).select(
        "doc_id", request
    )
    excerpts = work.stage(
        _read_excerpts(
            requests, texts, rule, f"{_STRETCH}, block long, words binary", work
        )
    ).rows
    work.release_shuffles()

    source_excerpts = excerpts.where("source_id IS NULL").select(
        "doc_id", "block", "words"
    )
    source_excerpts = source_excerpts.toDF("source_id", "block", "source")
    joined = salted_join(
        excerpts.where("source_id IS NOT NULL"),
        source_excerpts,
        ["source_id", "block"],
        "left",
    )
    offset = ((F.col("start") + shift - block_start) * _WORD_BYTES + 1).cast("int")
    return joined.withColumn(
        "source",
        F.substring("source", offset, F.length("words") + 2 * rule.slack * _WORD_BYTES),
    )


def _read_excerpts(
    requests: DataFrame,
    texts: DataFrame,
    rule: PassageMatchConfig,
    schema: str,
    work: Workspace,
) -> DataFrame:
    """Return one row per `request`, with the word hashes of the requested passages in `words`."""
    return map_partitions(
        _join_texts(requests, texts, work),
        partial(_extract_excerpts, rule.min_words - 1),
        schema,
    )


def _extract_excerpts(tail: int, batches: Batches) -> Iterator[Columns]:
    """Yield the word hashes in [start, end + tail) for each request, zero-padded outside the document."""
    for batch in rebatch_by_size(batches):
        words = WordBatch.split(batch["text"])
        requests = batch["requests"]
        rows = counts_to_row_indices(requests.value_lengths().to_numpy())
        n_words = np.diff(words.bounds)
        requests = pa.RecordBatch.from_struct_array(requests.flatten())
        starts = requests["start"].to_numpy()
        ends = requests["end"].to_numpy() + tail
        padding = np.maximum(-starts, ends - n_words[rows]).max(initial=0)
        counts = ends - starts
        bounds = padding + counts_to_offsets(n_words + padding)
        hashes = np.zeros(bounds[-1], np.uint32)
        hashes[concat_ranges(bounds[:-1], n_words)] = words.hashes().astype(np.uint32)
        for chunk in arrays.slice_by_size(counts, _EXCERPT_WORDS_AT_ONCE):
            excerpt = hashes[
                concat_ranges(bounds[rows[chunk]] + starts[chunk], counts[chunk])
            ]
            yield {
                **dict(zip(requests.column_names, requests[chunk].columns)),
                "doc_id": batch["doc_id"].to_numpy()[rows[chunk]],
                "words": arrays.to_binary(excerpt, counts_to_offsets(counts[chunk])),
            }


def _verify_batches(rule: PassageMatchConfig, batches: Batches) -> Iterator[Columns]:
    """Yield spans of consecutive passages that match their source."""
    for batch in rebatch_by_size(batches, "words"):
        words, bounds = arrays.from_binary(batch["words"], np.uint32)
        counts = np.diff(bounds) - rule.min_words + 1
        rows, positions = counts_to_row_indices(counts), concat_ranges(
            bounds[:-1], counts
        )
        starts = concat_ranges(batch["start"].to_numpy(), counts)
        is_repeat = _is_repeat(batch, rows, positions, rule)

        run_bounds = np.append(
            np.flatnonzero(run_start_mask(rows, is_repeat)), len(rows)
        )
        run_starts, lengths = (
            run_bounds[:-1][is_repeat[run_bounds[:-1]]],
            np.diff(run_bounds)[is_repeat[run_bounds[:-1]]],
        )
        key_columns = {
            name: batch[name].take(rows[run_starts])
            for name in ("doc_id", "source_id", "shift")
        }
        yield {
            **key_columns,
            "start": starts[run_starts],
            "end": starts[run_starts] + lengths,
        }


def _is_repeat(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    positions: np.ndarray,
    rule: PassageMatchConfig,
) -> np.ndarray:
    """Return whether the passage at each word position in the batch matches the source in its row."""
    words, bounds = arrays.from_binary(batch["words"], np.uint32)
    source, source_bounds = arrays.from_binary(batch["source"], np.uint32)
    shingles = hash_ngrams_unmixed(words, rule.shingle_words)
    source_shingles = hash_ngrams_unmixed(source, rule.shingle_words)
    n_shingles = np.diff(bounds) - rule.shingle_words + 1
    shingle_idx = concat_ranges(bounds[:-1], n_shingles)
    source_idx = concat_ranges(source_bounds[:-1], n_shingles)
    is_matched = np.zeros(len(words), bool)
    match_offsets = np.zeros(len(words), np.int64)
    is_matched[shingle_idx] = is_aligned = (
        shingles[shingle_idx] == source_shingles[rule.slack :][source_idx]
    )
    shingle_idx = shingle_idx[~is_aligned]
    source_idx = source_idx[~is_aligned]
    unmatched_shingles = shingles[shingle_idx]
    # Apply the smallest absolute offset last so it takes precedence.
    for offset in reversed(rule.moves[1:]):
        matched_idx = shingle_idx[
            unmatched_shingles == source_shingles[rule.slack + offset :][source_idx]
        ]
        is_matched[matched_idx], match_offsets[matched_idx] = True, offset

    def count_in_passage(flags: np.ndarray) -> np.ndarray:
        prefix_sums = counts_to_offsets(flags)
        return prefix_sums[positions + rule.width] - prefix_sums[positions]

    last = positions + rule.width - 1
    source_width = rule.width + match_offsets[last] - match_offsets[positions]
    is_similar = rule.is_similar(count_in_passage(is_matched), source_width)
    # A source within the slack of the passage itself would let the passage match its own shingles.
    doc_id, source_id, shift = (
        batch[name].to_numpy() for name in ("doc_id", "source_id", "shift")
    )
    is_within_slack = (doc_id == source_id) & (-shift <= rule.slack)
    is_exact = count_in_passage(is_matched & (match_offsets == 0)) == rule.width
    return is_exact | (
        is_similar & is_matched[positions] & is_matched[last] & ~is_within_slack[rows]
    )


def _summarize_repeats(repeats: DataFrame) -> DataFrame:
    """Return word counts, removed spans and source IDs for each document that contains a duplicate or its source."""
    # Keeping one span per start offset bounds a source's span count by its length, however many duplicates it has.
    source_start = F.greatest(F.col("start") + F.col("shift"), F.lit(0)).alias("start")
    source_spans = repeats.groupBy("source_id", source_start).agg(
        F.max(F.col("end") + F.col("shift"))
    )
    spans = repeats.drop("shift").unionByName(
        source_spans.toDF("doc_id", "start", "end"), allowMissingColumns=True
    )
    schema = f"doc_id long, n_repeated long, n_removed long, spans {SPANS_TYPE}, source_ids array<long>"
    return map_partitions(_partition_by_document(spans), _summarize_documents, schema)


def _summarize_documents(batches: Batches) -> Iterator[Columns]:
    """Aggregate spans per document. Those with a `source_id` are duplicates to remove; the rest are source spans."""
    for batch in rebatch_by_key(batches, "doc_id"):
        doc_id, start, end = (
            batch[name].to_numpy() for name in ("doc_id", "start", "end")
        )
        dup_idx = np.flatnonzero(
            batch["source_id"].is_valid().to_numpy(zero_copy_only=False)
        )
        repeated, removed = merge_span_arrays(
            start, end, doc_id=doc_id
        ), merge_span_arrays(start[dup_idx], end[dup_idx], doc_id=doc_id[dup_idx])
        source_id, unique_doc_ids = (
            batch["source_id"].drop_null().to_numpy(),
            doc_id[run_start_mask(doc_id)],
        )
        source_id = source_id[np.lexsort((source_id, doc_id[dup_idx]))]
        is_new_source = run_start_mask(doc_id[dup_idx], source_id)
        repeated_bounds, removed_bounds, source_bounds = (
            np.append(np.searchsorted(row_doc_ids, unique_doc_ids), len(row_doc_ids))
            for row_doc_ids in (
                repeated["doc_id"],
                removed["doc_id"],
                doc_id[dup_idx][is_new_source],
            )
        )
        spans = pa.StructArray.from_arrays(
            [removed["start"], removed["end"]], ["start", "end"]
        )
        yield {
            "doc_id": unique_doc_ids,
            "n_repeated": np.diff(
                counts_to_offsets(repeated["end"] - repeated["start"])[repeated_bounds]
            ),
            "n_removed": np.diff(
                counts_to_offsets(removed["end"] - removed["start"])[removed_bounds]
            ),
            "spans": arrays.to_list_array(spans, removed_bounds),
            "source_ids": arrays.to_list_array(source_id[is_new_source], source_bounds),
        }


def _remove_word_spans(batch: pa.RecordBatch) -> Columns:
    """Remove the words in each span, including their trailing whitespace."""
    words = WordBatch.split(batch["text"])
    spans = [doc_spans or [] for doc_spans in batch["spans"].to_pylist()]
    bounds = words.bounds
    texts = batch["text"].to_pylist()
    for row in np.flatnonzero(list(map(len, spans))):
        starts = np.append(
            words.starts[bounds[row] : bounds[row + 1]] - words.text_bounds[row],
            len(texts[row]),
        )
        texts[row] = remove_spans(
            texts[row],
            ((starts[span["start"]], starts[span["end"]]) for span in spans[row]),
        )
    return {
        "doc_id": batch["doc_id"],
        "n_words": np.diff(bounds),
        "n_removed": batch["n_removed"].fill_null(0),
        "n_repeated": np.minimum(
            batch["n_repeated"].fill_null(0).to_numpy(), np.diff(bounds)
        ),
        "spans": spans,
        "source_ids": [
            source_ids or [] for source_ids in batch["source_ids"].to_pylist()
        ],
        "text": texts,
    }
