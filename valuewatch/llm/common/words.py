"""Vectorized word tokenization and hashing for batches of UTF-8 texts, with no per-word Python objects."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from valuewatch.llm.common.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    from_binary,
    mix64,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"

# Lookup tables of word bytes: any non-whitespace byte, or only letters, digits and bytes of non-ASCII characters.
NON_SPACE = bytes(byte not in WHITESPACE for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

_LIMB = 8
_LIMB_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(_LIMB + 1)], np.uint64
)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster than `translate`, but only safe for all-ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(_LIMB, np.uint8)])
    limbs = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(limbs[starts] & _LIMB_MASKS[np.minimum(lengths, _LIMB)])
    long_ranges = np.flatnonzero(lengths > _LIMB)
    if len(long_ranges):
        n_tail_limbs = (lengths[long_ranges] - 1) // _LIMB
        offsets = concat_ranges(1, n_tail_limbs) * _LIMB
        masks = _LIMB_MASKS[
            np.minimum(np.repeat(lengths[long_ranges], n_tail_limbs) - offsets, _LIMB)
        ]
        tail_hashes = (
            mix64(limbs[np.repeat(starts[long_ranges], n_tail_limbs) + offsets] & masks)
            + offsets.astype(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_ranges] += np.add.reduceat(
            mix64(tail_hashes), counts_to_offsets(n_tail_limbs)[:-1]
        )
    return mix64(hashes + lengths.astype(np.uint64))


def hash_ngrams(
    values: np.ndarray, length: int, multiplier: np.uint64 = GOLDEN_GAMMA
) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram of `length` word hashes. Incomplete trailing n-grams are omitted."""
    return mix64(hash_ngrams_unmixed(values, length, multiplier))


def hash_ngrams_unmixed(
    values: np.ndarray, length: int, multiplier: np.uint64 = GOLDEN_GAMMA
) -> np.ndarray:
    """Like `hash_ngrams`, but skip the final bit mixing, which does not affect which hashes are equal."""
    count = max(len(values) - length + 1, 0)
    values = values.astype(np.uint64, copy=False)
    hashes = values[:count].copy()
    for offset in range(1, length):
        hashes *= multiplier
        hashes += values[offset : offset + count]
    return hashes


@dataclass(frozen=True)
class WordBatch:
    """A batch of texts tokenized into words. Positions are byte offsets from the start of the batch."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes = NON_SPACE) -> WordBatch:
        """Lowercase A-Z and tokenize each text into maximal runs of `word_bytes`."""
        raw, text_bounds = from_binary(texts)
        lowered = raw.tobytes().lower()
        in_word = np.frombuffer(lowered.translate(word_bytes), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(np.frombuffer(lowered, np.uint8), text_bounds, starts, ends)

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends - self.starts)
