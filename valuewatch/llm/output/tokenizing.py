"""Tokenization with the `tokenizers` library, cached so that each worker encodes each distinct word once."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from valuewatch.errors import MissingInputError
from valuewatch.llm.common.arrays import (
    counts_to_offsets,
    from_binary,
    to_binary,
    to_list_array,
)
from valuewatch.llm.common.words import hash_ranges

CACHE_BYTES = 32 << 20

_PIECES_PER_CALL = 256
# Covers every split rule in `_find_split_offsets`, along with whitespace and punctuation that tokenizers special-case.
_PROBE = "One two.  Three,\tfour café é\n\nit's 3.14 ends... (five), six .\n Seven\r\neight   nine,ten 日本 x́ y."


def get_default_tokenizer_path(file_name: str) -> str:
    """Return the path of a tokenizer file in the local directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError("Name a tokenizer file, or set TOKENIZER_DIR.")
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{file_name}"


@lru_cache(maxsize=1)
def shared_encoder(definition: bytes) -> Encoder:
    """Return the process-wide encoder for a tokenizer, so that its cache is reused across tasks."""
    return Encoder(definition)


class _PieceCache:
    """Caches token ids for text pieces. Entries are looked up by hash and verified byte for byte.

    When the pieces and their ids exceed `CACHE_BYTES`, entries with no cache hit since the last eviction are evicted.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], id_type: pa.DataType
    ) -> None:
        self._encode = encode
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(id_type))
        self._is_reused = np.empty(0, bool)
        # Lookup index: hashes in ascending order, each with its position in `_pieces`.
        self._hashes = np.empty(0, np.uint32)
        self._places = np.empty(0, np.int32)

    def ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the list of token ids for each piece. The pieces must be distinct."""
        data, offsets = from_binary(pieces)
        hashes = hash_ranges(data, offsets[:-1], np.diff(offsets)).astype(np.uint32)
        order = np.argsort(hashes)
        pieces = pieces.cast(pa.binary()).take(order)
        hashes = hashes[order]
        insertion_points = np.searchsorted(self._hashes, hashes)
        slots = np.full(len(pieces), -1, np.int32)
        if len(self._pieces):
            candidate_slots = self._places.take(insertion_points, mode="clip")
            is_hit = pc.equal(self._pieces.take(candidate_slots), pieces).to_numpy(
                zero_copy_only=False
            )
            slots[is_hit] = candidate_slots[is_hit]
            self._is_reused[slots[is_hit]] = True

        is_miss = slots < 0
        slots[is_miss] = self._learn(
            pieces.filter(is_miss), hashes[is_miss], insertion_points[is_miss]
        )
        slots[order] = slots.copy()
        token_ids = self._ids.take(slots)
        if self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        return token_ids

    def _learn(
        self, pieces: pa.Array, hashes: np.ndarray, insertion_points: np.ndarray
    ) -> np.ndarray:
        slots = len(self._pieces) + np.arange(len(pieces))
        token_ids = (
            self._encode(pieces[i : i + _PIECES_PER_CALL])
            for i in range(0, len(pieces), _PIECES_PER_CALL)
        )
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids = pa.concat_arrays([self._ids, *token_ids])
        self._is_reused = np.append(self._is_reused, np.zeros(len(pieces), bool))
        self._hashes, self._places = np.insert(
            self._hashes, insertion_points, hashes
        ), np.insert(self._places, insertion_points, slots)
        return slots

    def _forget(self) -> None:
        keep_mask = self._is_reused
        index_keep_mask = self._is_reused[self._places]
        self._pieces, self._ids = self._pieces.filter(keep_mask), self._ids.filter(
            keep_mask
        )
        self._hashes = self._hashes[index_keep_mask]
        self._places = (np.cumsum(keep_mask, dtype=np.int32) - 1)[
            self._places[index_keep_mask]
        ]
        self._is_reused = np.zeros(len(self._pieces), bool)


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without padding or truncation.

    Most tokenizers never merge across word boundaries, so text can be split there and its pieces looked up in a cache.
    A probe string checks whether this holds for the given tokenizer; if not, texts are encoded without splitting.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._cache = _PieceCache(
            self._encode_pieces, pa.from_numpy_dtype(self._id_type)
        )
        probe = pa.array([_PROBE.encode()])
        self.uses_cache = np.array_equal(
            self._encode_by_piece(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into a flat array of token ids and per-text offsets. Invalid bytes decode as U+FFFD."""
        return (
            self._encode_by_piece(texts)
            if self.uses_cache
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in _decode_texts(texts)
        ]
        return np.fromiter(
            chain.from_iterable(token_ids), np.uint32
        ), counts_to_offsets(list(map(len, token_ids)))

    def _encode_by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_binary(texts)
        split_offsets = _find_split_offsets(data, text_offsets)
        pieces = to_binary(data, split_offsets).dictionary_encode()
        token_ids = self._cache.ids_of(pieces.dictionary).take(pieces.indices)
        token_offsets = token_ids.offsets.to_numpy()[
            np.searchsorted(split_offsets, text_offsets)
        ]
        return token_ids.values.to_numpy().astype(np.uint32), token_offsets.astype(
            np.int64
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            _decode_texts(pieces), is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        return to_list_array(
            np.array(encoding.ids, self._id_type), counts_to_offsets(counts)
        )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into pieces.

    Splits at text boundaries, between an ASCII letter and a period, comma or newline, and before a space that follows
    a printable character. Printable means visible ASCII or a two-byte character from À on, none of which is
    whitespace.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    is_printable = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    is_printable[1:] |= (
        (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] < 0xE0) & (prev_bytes[1:] >= 0x80)
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (is_printable & (next_bytes == ord(" "))) | (
        is_letter & np.isin(next_bytes, list(b".,\n"), kind="sort")
    )
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
