"""Exact deduplication using Patricia tries keyed on the full text, with terminal nodes tracking the copy to keep."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuewatch.llm.common.batches import (
    Batches,
    Columns,
    rebatch_by_size,
    map_partitions,
    map_texts,
    estimate_partition_count,
)
from valuewatch.llm.common.documents import select_document_texts
from valuewatch.llm.common.words import WHITESPACE
from valuewatch.llm.dedup.patricia import PatriciaTrie
from valuewatch.operators.execution import stage
from valuewatch.operators.joins import size_aware_join

COMBINE_BYTES = 16 << 20
SUBTREES = 1024

_ROWS_PER_BATCH = 10_000
_COMBINED = "doc_id long, leader_id long, n_chars long, n_copies long, key binary"
_OWNED = {
    "doc_id": "long",
    "leader_id": "long",
    "keep_id": "long",
    "group_size": "long",
    "text_sha256": "string",
}


@dataclass(slots=True)
class _DuplicateGroup:
    """Value stored at a terminal trie node: the number of copies and their minimum (-length, ID) rank."""

    rank: tuple[int, int]
    n_copies: int = 0

    @property
    def doc_id(self) -> int:
        return self.rank[1]


def find_exact_duplicates(
    docs: DataFrame, ignored_chars: bytes = WHITESPACE
) -> DataFrame:
    """Group documents whose texts are byte-identical after removing the ASCII characters in `ignored_chars`.

    Returns one row per document: `doc_id`, `keep_id` (the copy with the most code points in its original text, with
    ties broken by smallest ID), `group_size`, `kept` and `text_sha256` (of the normalized text; informational only, as
    the bytes are compared directly). Null, empty and blank texts are all duplicates of one another. Empty input yields
    no rows; see `deduplicate_by_doc_id` for missing and duplicate IDs.

    A map-side combine first deduplicates each batch in a trie. Only the text of each group's leader within the batch is
    shuffled, so a large duplicate group never lands in a single task. Leaders are partitioned by length and content
    hash. Each partition's trie has `SUBTREES` subtrees, held in memory one at a time while Spark's sorter spills the rest.
    """
    texts = select_document_texts(docs).select(
        "doc_id", F.length("text").alias("n_chars"), F.col("text").cast("binary")
    )
    combined = map_texts(
        texts,
        lambda batch: _deduplicate_batch(batch, ignored_chars),
        _COMBINED,
        COMBINE_BYTES,
    )
    content_hash = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(
        F.xxhash64("doc_id")
    )
    by_subtree = (
        combined.withColumn("content_hash", content_hash)
        .repartition(estimate_partition_count(docs), F.length("key"), "content_hash")
        .withColumn("subtree", F.pmod("content_hash", F.lit(SUBTREES)))
        .sortWithinPartitions("subtree")
    )
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _OWNED.items())
    resolved = stage(map_partitions(by_subtree, _resolve_duplicate_groups, schema))

    is_leader = F.col("doc_id") == F.col("leader_id")
    leaders = resolved.narrowed(lambda df: df.where(is_leader).drop("doc_id"))
    followers = size_aware_join(
        resolved.rows.where(~is_leader).select("doc_id", "leader_id"),
        leaders,
        ["leader_id"],
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    all_docs = resolved.rows.where(is_leader).unionByName(followers)
    return all_docs.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def _insert(
    trie: PatriciaTrie[_DuplicateGroup],
    key: bytes,
    doc_id: int,
    n_chars: int,
    n_copies: int,
) -> _DuplicateGroup:
    rank = (-n_chars, doc_id)
    group = trie.setdefault(key, _DuplicateGroup(rank))
    group.rank = min(group.rank, rank)
    group.n_copies += n_copies
    return group


def _deduplicate_batch(batch: pa.RecordBatch, ignored_chars: bytes) -> Columns:
    """Assign each document the top-ranked copy in its batch as leader. Only leaders retain their key."""
    trie: PatriciaTrie[_DuplicateGroup] = PatriciaTrie()
    ids = batch["doc_id"].to_pylist()
    lengths = batch["n_chars"].to_pylist()
    keys = [text.as_py().translate(None, ignored_chars) for text in batch["text"]]
    groups = [
        _insert(trie, key, doc_id, n_chars, 1)
        for key, doc_id, n_chars in zip(keys, ids, lengths)
    ]
    return {
        "doc_id": ids,
        "leader_id": [group.doc_id for group in groups],
        "n_chars": lengths,
        "n_copies": [group.n_copies for group in groups],
        "key": [
            key if group.doc_id == doc_id else None
            for key, doc_id, group in zip(keys, ids, groups)
        ],
    }


def _resolve_duplicate_groups(batches: Batches) -> Iterator[Columns]:
    """Resolve a partition's groups one subtree at a time. Followers pass through and are joined to their leaders later."""
    rows = (
        row for batch in rebatch_by_size(batches, "key") for row in batch.to_pylist()
    )
    output_rows: list[tuple] = []
    for _, subtree_rows in groupby(rows, itemgetter("subtree")):
        trie: PatriciaTrie[_DuplicateGroup] = PatriciaTrie()
        leaders = []
        for row in subtree_rows:
            doc_id, key = row["doc_id"], row["key"]
            if key is None:
                output_rows.append((doc_id, row["leader_id"], None, None, None))
            else:
                group = _insert(trie, key, doc_id, row["n_chars"], row["n_copies"])
                leaders.append((doc_id, group, hashlib.sha256(key).hexdigest()))
        output_rows += [
            (doc_id, doc_id, group.doc_id, group.n_copies, digest)
            for doc_id, group, digest in leaders
        ]
        if len(output_rows) >= _ROWS_PER_BATCH:
            yield dict(zip(_OWNED, zip(*output_rows)))
            output_rows = []
    if output_rows:
        yield dict(zip(_OWNED, zip(*output_rows)))
