"""Whole numbers packed for shuffles and for memory-mapped lookups."""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative whole numbers byte by byte, so that unused high bytes cost nothing."""
    planes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """The 64-bit numbers that :func:`pack` was given."""
    count = int.from_bytes(packed[:8], "little")
    planes = pa.decompress(packed[8:], 8 * count, codec="zstd", asbytes=True) if count else b""
    return np.frombuffer(planes, np.uint8).reshape(8, count).T.copy().view("<i8").reshape(count)


def mapped(values: np.ndarray) -> np.ndarray:
    """The same array backed by an unnamed temporary file instead of memory."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class EliasFano:
    """An ascending sequence as memory-mapped low bytes plus one bit string of its high parts.

    It takes whole low bytes and about two bits more for each value. Values are
    decoded a chunk at a time, where a directory of first values points.
    """

    CHUNK = 1 << 16

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        spare = int(values[-1]) // max(1, self.size) if self.size else 0
        self._low_bytes = -(-spare.bit_length() // 8)
        self._firsts = values[:: self.CHUNK].copy()
        self._lows = mapped(np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)[:, : self._low_bytes].copy())
        highs = values >> (8 * self._low_bytes)
        self._bases = highs[:: self.CHUNK].copy()
        self._bits = [
            mapped(self._unary(highs[at : at + self.CHUNK] - highs[at])) for at in range(0, self.size, self.CHUNK)
        ]

    @staticmethod
    def _unary(highs: np.ndarray) -> np.ndarray:
        bits = np.zeros(int(highs[-1]) + len(highs), np.uint8)
        bits[highs + np.arange(len(highs))] = 1
        return np.packbits(bits)

    def chunk(self, number: int) -> np.ndarray:
        """The values of one chunk."""
        ones = np.flatnonzero(np.unpackbits(self._bits[number]))
        highs = ones - np.arange(len(ones)) + self._bases[number]
        lows = np.zeros((len(ones), 8), np.uint8)
        lows[:, : self._low_bytes] = self._lows[number * self.CHUNK : number * self.CHUNK + len(ones)]
        return (highs << (8 * self._low_bytes)) + lows.view("<i8").reshape(-1)

    def take(self, places: np.ndarray) -> np.ndarray:
        """The values at ``places``."""
        found, chunks = np.zeros(len(places), np.int64), places // self.CHUNK
        for number in np.unique(chunks).tolist():
            own = chunks == number
            found[own] = self.chunk(number)[places[own] % self.CHUNK]
        return found

    def successor(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each wanted number, the place of the first value not below it, and whether they are equal.

        Values must differ from each other.
        """
        places, equal = np.full(len(wanted), self.size), np.zeros(len(wanted), bool)
        if not self.size:
            return places, equal
        chunks = np.maximum(np.searchsorted(self._firsts, wanted, "right") - 1, 0)
        for number in np.unique(chunks).tolist():
            own = np.flatnonzero(chunks == number)
            values = self.chunk(number)
            at = np.searchsorted(values, wanted[own])
            places[own] = at + number * self.CHUNK
            equal[own] = values[np.minimum(at, len(values) - 1)] == wanted[own]
        return places, equal
