"""Byte-plane and bit-plane compression for arrays of unsigned integers.

A plane holds the same byte or bit position of every value. High-order planes are mostly constant and each plane is
entropy-coded separately, so the planes compress better than the raw values.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

from valuewatch.errors import InvalidInputError

LAYOUTS = ("byte", "bit")


class PlaneCodec:
    """Transposes values into `byte` or `bit` planes, least significant first, with one zstandard frame per plane."""

    def __init__(self, layout: str = "byte", level: int = 3) -> None:
        if layout not in LAYOUTS:
            raise InvalidInputError(
                f"The layout must be one of {LAYOUTS}, not {layout!r}."
            )
        self._bits = 8 if layout == "byte" else 1
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._decompressor = zstandard.ZstdDecompressor()

    def pack(self, values: np.ndarray) -> list[bytes]:
        """Compress `values` into planes, omitting the all-zero planes above the maximum value's highest bit."""
        shifts = range(0, int(values.max(initial=0)).bit_length(), self._bits)
        planes = ((values >> shift).astype(np.uint8) for shift in shifts)
        return [
            self._compressor.compress(
                plane if self._bits == 8 else np.packbits(plane & 1)
            )
            for plane in planes
        ]

    def unpack(
        self, planes: Sequence[bytes], count: int, dtype: type | str = np.uint32
    ) -> np.ndarray:
        """Decode `count` values from the output of `pack`. Raises `zstandard.ZstdError` if a plane is corrupt."""
        values = np.zeros(count, dtype)
        for plane_index, frame in enumerate(planes):
            plane = np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            plane = plane if self._bits == 8 else np.unpackbits(plane, count=count)
            values |= plane.astype(dtype) << plane_index * self._bits
        return values
