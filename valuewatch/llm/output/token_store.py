"""Token id storage in fixed-size compressed chunks, with an index for range reads.

    chunks/         one row per chunk: its planes (one zstandard frame each) and the documents that overlap it
    index/          one row per chunk: its global token offset, documents, size and file
    manifest.json   settings and totals; written last, so a store without it is incomplete

A shard is the contiguous range of documents written by one task. Its ids are chunked regardless of document boundaries,
so only its last chunk can be partial. Parquet is only a container format: it gives each shard an atomic commit on any
file system.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuewatch.errors import InvalidInputError
from valuewatch.llm.common.arrays import counts_to_offsets, to_binary, to_list_array
from valuewatch.llm.common.batches import (
    Batches,
    Columns,
    rebatch_by_size,
    map_partitions,
    estimate_partition_count,
)
from valuewatch.llm.common.documents import text_or_empty
from valuewatch.llm.common.planes import PlaneCodec
from valuewatch.llm.output.tokenizing import shared_encoder
from valuewatch.operators.execution import measure_stored, stage
from valuewatch.operators.joins import size_aware_join
from valuewatch.sources import storage

_ENCODE_BATCH_BYTES = 2 << 20
_ROW_GROUP_BYTES = 8 << 20
_CHUNKS_SCHEMA = """shard int, offset long, n_ids int, n_bytes long, planes array<binary>,
    doc_ids array<long>, doc_offsets array<long>, doc_lengths array<long>"""


@dataclass(frozen=True)
class TokenFormat:
    """Storage settings: end-of-document token id, ids per chunk, plane layout (`byte` or `bit`) and zstandard level."""

    end_id: int = 1
    chunk_ids: int = 1 << 16
    layout: str = "byte"
    level: int = 3

    def __post_init__(self) -> None:
        if self.chunk_ids < 1:
            raise InvalidInputError("A chunk must hold at least one id.")
        self.codec()

    def codec(self) -> PlaneCodec:
        return PlaneCodec(self.layout, self.level)


@dataclass(frozen=True)
class TokenStore:
    """A fully written store of token ids."""

    spark: SparkSession
    path: str
    format: TokenFormat

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        format: TokenFormat = TokenFormat(),
    ) -> TokenStore:
        """Tokenize each row's full text, append `end_id`, and write the token ids in ascending `doc_id` order.

        Null or empty text produces only `end_id`. Every row is written so that resampled documents keep their weight:
        rows with the same `doc_id` are sorted by text, and null ids sort first. Empty input produces a valid, empty
        store. Raises `InvalidInputError` if the path already exists, since a store is never overwritten.
        """
        spark = docs.sparkSession
        if storage.exists(spark, path):
            raise InvalidInputError(f"{path} exists already.")
        definition = spark.sparkContext.broadcast(
            storage.read_bytes(spark, tokenizer_path)
        )
        texts = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            text_or_empty().cast("binary").alias("text"),
        )
        sorted_texts = texts.repartitionByRange(
            estimate_partition_count(docs), "doc_id"
        ).sortWithinPartitions("doc_id", "text")
        chunks = map_partitions(
            sorted_texts, partial(_write_shard, definition, format), _CHUNKS_SCHEMA
        )
        options = {
            "parquet.block.size": _ROW_GROUP_BYTES,
            "parquet.enable.dictionary": False,
        }
        chunks.write.options(**options).parquet(f"{path}/chunks", compression="none")
        definition.unpersist()

        store = cls(spark, path, format)
        _build_chunk_index(store._chunks()).write.parquet(f"{path}/index")
        sums = (
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("n_documents", "n_ids", "n_bytes")
        )
        totals = (
            store.index()
            .agg(F.count(F.lit(1)).alias("n_chunks"), *sums)
            .first()
            .asDict()
        )
        manifest = {
            "format": asdict(format),
            "tokenizer": tokenizer_path.rsplit("/", 1)[-1],
            **totals,
        }
        storage.write_json(spark, f"{path}/manifest.json", manifest)
        return store

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        """Open an existing store. Raises `MissingInputError` if it is missing or incomplete."""
        return cls(
            spark,
            path,
            TokenFormat(
                **storage.require_json(spark, f"{path}/manifest.json")["format"]
            ),
        )

    def index(self) -> DataFrame:
        """Return one row per chunk. `start` is its global token offset and `offset` is its offset within the shard."""
        return self.spark.read.parquet(f"{self.path}/index")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids` (32-bit little-endian).

        Only documents that span a chunk boundary are shuffled, to reassemble their fragments.
        """
        shards = stage(
            self.index()
            .where("offset = 0")
            .select("shard", F.col("start").alias("shard_start"))
        )
        chunks = size_aware_join(self._chunks(), shards, ["shard"])
        schema = "doc_id long, start long, n_tokens long, offset long, ids binary"
        complete_docs = map_partitions(
            chunks, partial(_read_documents, self.format, whole=True), schema
        )
        fragments = map_partitions(
            chunks, partial(_read_documents, self.format, whole=False), schema
        )
        sorted_fragments = F.array_sort(F.collect_list(F.struct("offset", "ids")))[
            "ids"
        ]
        # array_join only accepts strings; casting between binary and string preserves the bytes.
        concatenated_ids = F.array_join(
            sorted_fragments.cast("array<string>"), ""
        ).cast("binary")
        return complete_docs.drop("offset").union(
            fragments.groupBy("doc_id", "start", "n_tokens").agg(
                concatenated_ids.alias("ids")
            )
        )

    def read(self, start: int, stop: int) -> DataFrame:
        """Read the token ids at positions [`start`, `stop`), as one row of `start` and `ids` per overlapping chunk.

        Shard and offset bounds from the index are pushed down to the scan to skip irrelevant row groups.
        """
        index_entries = self.index().where(
            (F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start)
        )
        bound_exprs = {
            f"{agg_fn.__name__}_{name}": agg_fn(name)
            for agg_fn in (F.min, F.max)
            for name in ("shard", "offset")
        }
        index_entries = measure_stored(
            index_entries.select("shard", "offset", "start"), **bound_exprs
        )
        chunks = self._chunks().select("shard", "offset", "n_ids", "planes")
        for name in ("shard", "offset"):
            chunks = chunks.where(
                F.col(name).between(
                    index_entries.metrics[f"min_{name}"],
                    index_entries.metrics[f"max_{name}"],
                )
            )
        matched_chunks = size_aware_join(chunks, index_entries, ["shard", "offset"])
        return map_partitions(
            matched_chunks,
            partial(_read_range, self.format, start, stop),
            "start long, ids array<long>",
        )

    def _chunks(self) -> DataFrame:
        return self.spark.read.schema(_CHUNKS_SCHEMA).parquet(f"{self.path}/chunks")


class _ShardBuffer:
    """Buffers one task's token ids and emits them in chunks."""

    def __init__(self, format: TokenFormat) -> None:
        self._format, self._codec = format, format.codec()
        self._offset = 0
        self._ids = np.empty(0, np.uint32)
        self._doc_ids = pa.array([], pa.int64())
        self._doc_bounds = np.zeros(1, np.int64)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._ids = np.concatenate(
            [self._ids, np.insert(token_ids, offsets[1:], self._format.end_id)]
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._doc_bounds = np.append(
            self._doc_bounds, self._doc_bounds[-1] + np.cumsum(np.diff(offsets) + 1)
        )

    def chunks(self, min_tokens: int) -> Iterator[Columns]:
        while len(self._ids) >= min_tokens:
            token_ids, self._ids = np.split(self._ids, [self._format.chunk_ids])
            end = self._offset + len(token_ids)
            planes = self._codec.pack(token_ids)
            n_started = np.searchsorted(self._doc_bounds, end)
            n_ended = np.searchsorted(self._doc_bounds[1:], end, "right")
            list_offsets = np.array([0, n_started])
            yield {
                "shard": [TaskContext.get().partitionId()],
                "offset": [self._offset],
                "n_ids": [len(token_ids)],
                "n_bytes": [sum(map(len, planes))],
                "planes": [planes],
                "doc_ids": to_list_array(self._doc_ids[:n_started], list_offsets),
                "doc_offsets": to_list_array(
                    self._doc_bounds[:n_started], list_offsets
                ),
                "doc_lengths": to_list_array(
                    np.diff(self._doc_bounds[: n_started + 1]), list_offsets
                ),
            }
            self._offset, self._doc_ids, self._doc_bounds = (
                end,
                self._doc_ids[n_ended:],
                self._doc_bounds[n_ended:],
            )


def _write_shard(
    definition: Broadcast[bytes], format: TokenFormat, batches: Batches
) -> Iterator[Columns]:
    buffer = _ShardBuffer(format)
    for batch in rebatch_by_size(batches, "text", _ENCODE_BATCH_BYTES):
        buffer.add(
            batch["doc_id"], *shared_encoder(definition.value).encode(batch["text"])
        )
        yield from buffer.chunks(format.chunk_ids)
    yield from buffer.chunks(1)


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    """Build the index with each chunk's global token offset. The cumulative sum runs over one row per shard."""
    entries = chunks.select(
        "shard",
        "offset",
        "n_ids",
        "n_bytes",
        F.size(
            F.filter("doc_offsets", lambda doc_offset: doc_offset >= F.col("offset"))
        ).alias("n_documents"),
        F.array_min("doc_ids").alias("first_doc_id"),
        F.array_max("doc_ids").alias("last_doc_id"),
        F.col("_metadata.file_name").alias("file"),
    )
    shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shards = (
        chunks.groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
        .select("shard", shard_start.alias("start"))
    )
    return size_aware_join(entries, stage(shards), ["shard"]).withColumn(
        "start", F.col("start") + F.col("offset")
    )


def _decode_chunks(
    format: TokenFormat, batches: Batches
) -> Iterator[tuple[dict, np.ndarray]]:
    codec = format.codec()
    for batch in batches:
        for row in range(len(batch)):
            (chunk,) = batch[row : row + 1].to_pylist()
            yield chunk, codec.unpack(chunk["planes"], chunk["n_ids"], "<u4")


def _read_documents(
    format: TokenFormat, batches: Batches, *, whole: bool
) -> Iterator[Columns]:
    """Yield documents contained in a single chunk if `whole` is true, otherwise fragments of multi-chunk documents."""
    for chunk, token_ids in _decode_chunks(format, batches):
        offsets = np.array(chunk["doc_offsets"])
        lengths = np.array(chunk["doc_lengths"])
        counts = np.diff(
            np.append(np.maximum(offsets - chunk["offset"], 0), len(token_ids))
        )
        is_selected = (counts == lengths) == whole
        yield {
            "doc_id": pa.array(chunk["doc_ids"], pa.int64()).filter(is_selected),
            "start": chunk["shard_start"] + offsets[is_selected],
            "n_tokens": lengths[is_selected],
            "offset": np.full(is_selected.sum(), chunk["offset"]),
            "ids": to_binary(
                token_ids[np.repeat(is_selected, counts)],
                counts_to_offsets(counts[is_selected]),
            ),
        }


def _read_range(
    format: TokenFormat, start: int, stop: int, batches: Batches
) -> Iterator[Columns]:
    for chunk, token_ids in _decode_chunks(format, batches):
        slice_start = max(start, chunk["start"])
        yield {
            "start": [slice_start],
            "ids": [
                token_ids[slice_start - chunk["start"] : stop - chunk["start"]].astype(
                    np.int64
                )
            ],
        }
