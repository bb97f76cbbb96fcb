"""Score documents by the cross-entropy difference between a target and a background language model.

Implements Moore and Lewis (2010). Corpus-wide n-gram counts are neither pruned nor broadcast. Each block of documents
sends its distinct n-grams as packed messages to the shards that own them; each shard aggregates the partial counts and
returns the totals to every block. An n-gram is shuffled once per block regardless of its frequency. An initial unigram
exchange tells each block which of its words are in the vocabulary, so the vocabulary is never collected either.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuewatch.llm.common.arrays import run_start_mask, mix64
from valuewatch.llm.common.batches import (
    Batches,
    Columns,
    arrow_schema,
    rebatch_by_size,
    map_partitions,
    to_batch,
)
from valuewatch.llm.common.documents import select_document_bytes
from valuewatch.llm.common.planes import PlaneCodec
from valuewatch.llm.common.words import WordBatch
from valuewatch.llm.selection.ngrams import (
    END,
    SPECIAL_TOKENS,
    UNKNOWN,
    Block,
    NgramConfig,
    ngram_keys,
)
from valuewatch.operators.execution import (
    Materialized,
    Workspace,
    repartition_for_compute,
    stage,
)
from valuewatch.operators.joins import size_aware_join

BLOCK_BYTES = 4 << 20
TOKENS_PER_SHARD = 2_000_000
# With more shards, each message would hold too few n-grams to be worth packing.
MAX_SHARDS = 4096

_MERGE_ENTRIES = 1 << 20
_SHARDS_PER_TASK = 4
_BLOCK_SCHEMA = """block long, doc_ids array<long>, lengths array<long>, is_target array<boolean>, planes array<binary>,
    words binary, n_target long, n_all long"""
_VOCAB_MASK_SCHEMA = "block long, is_known binary"
_SHARD_MESSAGE_SCHEMA = "block long, shard int, n_grams int, planes array<binary>"
_LOSS_SCHEMA = "doc_id long, is_target boolean, n_tokens long, target_loss double, background_loss double"


def cross_entropy_difference(
    docs: DataFrame, target_ids: DataFrame, shape: NgramConfig = NgramConfig()
) -> DataFrame:
    """Score each document with a target model trained on `target_ids` and a background model trained on all `docs`.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Returns one row per document:
    `doc_id`, `is_target`, `n_tokens`, `target_loss` and `background_loss` (bits per token), and `score`, the target
    loss minus the background loss. Lower scores indicate documents more similar to the target.

    Null or empty text is scored on its end token alone. With no target documents, every word is out of vocabulary and
    scores are meaningless. Null, duplicate and unmatched target ids are ignored. Empty input returns no rows; see
    `deduplicate_by_doc_id` for how missing and duplicate document ids are handled.
    """
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        target_flags = workspace.stage(
            target_ids.select(
                F.col("doc_id").cast("long"), F.lit(True).alias("is_target")
            ).distinct()
        )
        texts = size_aware_join(
            repartition_for_compute(select_document_bytes(docs)),
            target_flags,
            ["doc_id"],
            "left",
        ).fillna({"is_target": False})
        encoded = map_partitions(texts, _encode, _BLOCK_SCHEMA)
        staged = workspace.stage(
            encoded,
            target=F.zeroifnull(F.sum("n_target")),
            all=F.zeroifnull(F.sum("n_all")),
        )
        n_tokens = (staged.metrics["target"], staged.metrics["all"])
        workspace.release_shuffles()

        n_ids = _count_vocabulary(staged.rows, shape.min_count) + len(SPECIAL_TOKENS)
        word_counts = _corpus_counts(staged.rows, n_tokens[1], 1)
        build_mask = partial(_build_vocab_mask, shape.min_count)
        vocab_masks = _stage_and_clean_shuffles(
            _map_blocks_with_counts(
                staged.rows.select("block", "words"),
                word_counts,
                build_mask,
                _VOCAB_MASK_SCHEMA,
            ),
            workspace,
        )
        blocks = size_aware_join(staged.rows, vocab_masks, ["block"])

        ngram_counts = _stage_and_clean_shuffles(
            _corpus_counts(blocks, n_tokens[1], shape.order), workspace
        ).rows
        losses = _map_blocks_with_counts(
            blocks,
            ngram_counts,
            partial(_score_block, n_tokens, n_ids, shape),
            _LOSS_SCHEMA,
        )
        return stage(
            losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))
        ).rows


def _stage_and_clean_shuffles(df: DataFrame, workspace: Workspace) -> Materialized:
    """Materialize the result of an exchange and release its shuffle files before the next exchange starts."""
    staged = workspace.stage(df)
    # Spark can retain its most recent query, and that query's shuffle files, until another query runs.
    staged.rows.isEmpty()
    workspace.release_shuffles()
    return staged


def _count_vocabulary(blocks: DataFrame, min_count: int) -> int:
    """Count the distinct words that occur at least `min_count` times in the target documents."""

    def count_words(batches: Batches) -> Iterator[Columns]:
        codec = PlaneCodec()
        for row in _iter_rows(batches):
            block = _decode_block(row, codec)
            tokens = block.tokens[np.repeat(block.is_target, block.lengths)].view(
                np.int64
            )
            yield dict(
                zip(
                    ("word", "count"),
                    np.unique(tokens[tokens != END], return_counts=True),
                )
            )

    partial_counts = map_partitions(
        blocks.where("n_target > 0"), count_words, "word long, count long"
    )
    return (
        partial_counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= min_count)
        .count()
    )


def _word_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's word hashes and the word count of each text."""
    word_batches = (
        WordBatch.split(chunk["text"]) for chunk in rebatch_by_size([batch])
    )
    hashes, n_words = zip(
        *((words.hashes(), np.diff(words.bounds)) for words in word_batches)
    )
    return np.concatenate(hashes), np.concatenate(n_words)


def _encode(batches: Batches) -> Iterator[Columns]:
    """Dictionary-encode texts into blocks keyed by their first `doc_id`, with tokens stored as indices into `words`."""
    codec = PlaneCodec(level=1)
    for batch in rebatch_by_size(batches, "text", BLOCK_BYTES):
        hashes, n_words = _word_hashes(batch)
        token_ids, words = pd.factorize(np.insert(hashes, np.cumsum(n_words), END))
        doc_ids = batch["doc_id"].to_numpy()
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        yield {
            "block": doc_ids[:1],
            "doc_ids": [doc_ids],
            "lengths": [n_words + 1],
            "is_target": [is_target],
            "planes": [codec.pack(token_ids.astype(np.uint32))],
            "words": [words.tobytes()],
            "n_target": [(n_words + 1)[is_target].sum()],
            "n_all": [len(token_ids)],
        }


def _decode_block(row: dict, codec: PlaneCodec) -> Block:
    """Decode a stored block. If it has an `is_known` bitmask, map out-of-vocabulary words to `UNKNOWN`."""
    words = np.frombuffer(row["words"], np.uint64)
    if "is_known" in row:
        is_known = np.unpackbits(
            np.frombuffer(row["is_known"], np.uint8), count=len(words)
        )
        words = np.where(is_known, words, np.uint64(UNKNOWN))
    return Block(
        words[codec.unpack(row["planes"], row["n_all"])],
        np.array(row["lengths"]),
        np.array(row["is_target"]),
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for i in range(0, len(batch), 16)
        for row in batch[i : i + 16].to_pylist()
    )


def _corpus_counts(blocks: DataFrame, n_tokens: int, order: int) -> DataFrame:
    """Return one message per (block, shard) with corpus-wide counts for the block's n-grams in that shard.

    Each shard reads its messages twice, to aggregate and then to serve lookups, so it only keeps distinct n-grams in
    memory.
    """
    n_tasks = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = min(
        max(math.ceil(n_tokens / TOKENS_PER_SHARD), n_tasks * _SHARDS_PER_TASK),
        MAX_SHARDS,
    )
    messages = map_partitions(
        blocks, partial(_emit_partial_counts, order, n_shards), _SHARD_MESSAGE_SCHEMA
    )
    partitioned = messages.repartition(math.ceil(n_shards / _SHARDS_PER_TASK), "shard")
    duplicated = partitioned.withColumn("is_question", F.explode(F.lit([False, True])))
    sorted_messages = duplicated.sortWithinPartitions("shard", "is_question")
    return map_partitions(
        sorted_messages, _serve_count_lookups, _SHARD_MESSAGE_SCHEMA
    ).withColumn("n_shards", F.lit(n_shards))


def _group_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort n-gram keys by shard, and the sorted shard ids."""
    shards = (mix64(keys) % np.uint64(n_shards)).astype(np.uint16)
    sort_idx = np.argsort(shards, kind="stable")
    return sort_idx, shards[sort_idx]


def _emit_partial_counts(
    order: int, n_shards: int, batches: Batches
) -> Iterator[Columns]:
    """Emit one message per (block, shard): delta-encoded n-gram keys, then target counts, then overall counts."""
    codec = PlaneCodec(level=1)
    for row in _iter_rows(batches):
        count_table = _decode_block(row, codec).tally(order)
        sort_idx, shards = _group_by_shard(count_table[0], n_shards)
        shard_starts = np.flatnonzero(run_start_mask(shards))
        count_table = count_table[:, sort_idx]
        prev_keys = np.roll(count_table[0], 1)
        prev_keys[shard_starts] = 0
        count_table[0] -= prev_keys
        parts = np.split(count_table, shard_starts[1:], axis=1)
        yield {
            "block": np.full(len(parts), row["block"]),
            "shard": shards[shard_starts],
            "n_grams": [part.shape[1] for part in parts],
            "planes": [codec.pack(part.ravel()) for part in parts],
        }


def _serve_count_lookups(batches: Batches) -> Iterator[Columns]:
    codec = PlaneCodec(level=1)

    def decode_counts(message: dict) -> np.ndarray:
        count_table = codec.unpack(
            message["planes"], 3 * message["n_grams"], np.uint64
        ).reshape(3, -1)
        np.cumsum(count_table[0], out=count_table[0])
        return count_table

    for (shard, is_lookup), messages in groupby(
        _iter_rows(batches), itemgetter("shard", "is_question")
    ):
        if not is_lookup:
            totals = _merge_counts(map(decode_counts, messages))
            continue
        while chunk := [message for _, message in zip(range(256), messages)]:
            results = (
                totals[1:, np.searchsorted(totals[0], decode_counts(message)[0])]
                for message in chunk
            )
            yield {
                "block": [message["block"] for message in chunk],
                "shard": [shard] * len(chunk),
                "n_grams": [message["n_grams"] for message in chunk],
                "planes": [codec.pack(counts.ravel()) for counts in results],
            }


def _merge_counts(count_tables: Iterable[np.ndarray]) -> np.ndarray:
    """Sum count tables by key.

    Buffered entries are merged once they outnumber those already merged, so memory scales with the size of the result.
    """

    def sum_by_key(parts: list[np.ndarray]) -> np.ndarray:
        entries = np.concatenate(parts, axis=1)
        entries = entries[:, np.argsort(entries[0], kind="stable")]
        run_starts = np.flatnonzero(run_start_mask(entries[0]))
        return np.vstack(
            [entries[0, run_starts], np.add.reduceat(entries[1:], run_starts, axis=1)]
        )

    parts, n_buffered = [], 0
    for count_table in count_tables:
        parts.append(count_table)
        n_buffered += count_table.shape[1]
        if n_buffered > max(parts[0].shape[1], _MERGE_ENTRIES):
            parts, n_buffered = [sum_by_key(parts)], 0
    return sum_by_key(parts)


def _map_blocks_with_counts(
    blocks: DataFrame,
    counts: DataFrame,
    func: Callable[[dict, list[dict]], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup blocks with their count messages and apply `func` to each block and its messages, sorted by shard."""
    output_schema = arrow_schema(schema)

    def apply_to_block(block_table: pa.Table, parcels: pa.Table) -> pa.Table:
        (row,) = block_table.to_pylist()
        return pa.table(
            to_batch(func(row, parcels.sort_by("shard").to_pylist()), output_schema)
        )

    cogrouped = (
        blocks.toDF(*blocks.columns).groupBy("block").cogroup(counts.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        lambda block, parcels: apply_to_block(block, parcels), schema
    )


def _assemble_counts(keys: np.ndarray, parcels: list[dict]) -> np.ndarray:
    """Combine shard messages (`parcels`) into target and overall count rows aligned with the sorted distinct `keys`."""
    codec = PlaneCodec()
    shard_counts = [
        codec.unpack(message["planes"], 2 * message["n_grams"], np.int64).reshape(2, -1)
        for message in parcels
    ]
    sort_idx, _ = _group_by_shard(keys, parcels[0]["n_shards"])
    counts = np.empty((2, len(sort_idx)), np.int64)
    counts[:, sort_idx] = np.concatenate(shard_counts, axis=1)
    return counts


def _build_vocab_mask(min_count: int, row: dict, parcels: list[dict]) -> Columns:
    words = np.frombuffer(row["words"], np.uint64)
    keys, inverse = np.unique(ngram_keys(words, 1), return_inverse=True)
    is_known = (_assemble_counts(keys, parcels)[0, inverse] >= max(min_count, 1)) | (
        words == END
    )
    return {"block": [row["block"]], "is_known": [np.packbits(is_known).tobytes()]}


def _score_block(
    n_tokens: tuple[int, int],
    n_ids: int,
    shape: NgramConfig,
    row: dict,
    parcels: list[dict],
) -> Columns:
    block = _decode_block(row, PlaneCodec())
    counts = _assemble_counts(block.tally(shape.order)[0], parcels)
    target_loss, background_loss = block.losses(counts, n_tokens, n_ids, shape)
    doc_columns = {
        "doc_id": row["doc_ids"],
        "is_target": block.is_target,
        "n_tokens": block.lengths,
    }
    return {
        **doc_columns,
        "target_loss": target_loss,
        "background_loss": background_loss,
    }
