"""Wavelet matrix over token ids: one bit plane per id bit, with rank and select.

The planes alone are stored.  Ranks are sums of set bits per 64-bit word, counted when a
plane is first used; with them a token is read, counted or located without unpacking the
sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def build_planes(ids: np.ndarray, width: int) -> list[bytes]:
    """Bit planes of ``ids``, highest bit first; after each, zeros move stably before ones."""
    planes = []
    for bit in range(width - 1, -1, -1):
        ones = ids & ids.dtype.type(1 << bit) != 0
        planes.append(np.packbits(ones, bitorder="little").tobytes())
        ids = np.concatenate([ids[~ones], ids[ones]])
    return planes


class WaveletMatrix:
    """Token sequence of length ``n`` held as bit planes."""

    def __init__(self, planes: Sequence[bytes], n: int):
        self.n = n
        self.width = len(planes)
        self._words = [np.frombuffer(p + bytes(-len(p) % 8 + 8), "<u8") for p in planes]
        self._ranks: list[np.ndarray | None] = [None] * self.width

    def _rank_words(self, plane: int) -> np.ndarray:
        ranks = self._ranks[plane]
        if ranks is None:
            ranks = np.zeros(len(self._words[plane]) + 1, np.int64)
            np.cumsum(np.bitwise_count(self._words[plane]), out=ranks[1:])
            self._ranks[plane] = ranks
        return ranks

    def _rank1(self, plane: int, at: np.ndarray) -> np.ndarray:
        """Set bits of a plane before each position."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self._words[plane][word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self._rank_words(plane)[word] + np.bitwise_count(below)

    def _zeros(self, plane: int) -> int:
        return self.n - int(self._rank_words(plane)[-1])

    def _select(self, plane: int, ordinals: np.ndarray, value: int) -> np.ndarray:
        """Positions of the bits equal to ``value`` with the given ordinals, from 0."""
        ranks = self._rank_words(plane)
        if not value:
            ranks = np.arange(len(ranks)) * 64 - ranks
        word = np.searchsorted(ranks, ordinals, "right") - 1
        bits = np.unpackbits(self._words[plane][word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        within = np.cumsum(bits == value, axis=1) == (ordinals - ranks[word] + 1)[:, None]
        return word * 64 + within.argmax(1)

    def access(self, positions) -> np.ndarray:
        """The ids at the given positions."""
        at = np.asarray(positions, np.int64)
        ids = np.zeros(len(at), np.int64)
        for plane in range(self.width):
            ones = self._rank1(plane, at)
            bit = (self._words[plane][at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            ids = ids << 1 | bit
            at = np.where(bit, self._zeros(plane) + ones, at - ones)
        return ids

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie after the last plane."""
        span = np.array([0, end], np.int64)
        for plane in range(self.width):
            ones = self._rank1(plane, span)
            span = self._zeros(plane) + ones if token >> (self.width - 1 - plane) & 1 else span - ones
        return int(span[0]), int(span[1])

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end`` (the whole sequence by default)."""
        if not 0 <= token < 1 << self.width:
            return 0
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def locate(self, token: int) -> np.ndarray:
        """All positions of ``token``, ascending."""
        if not self.count(token):
            return np.zeros(0, np.int64)
        at = np.arange(*self._range(token, self.n), dtype=np.int64)
        for plane in range(self.width - 1, -1, -1):
            bit = token >> (self.width - 1 - plane) & 1
            at = self._select(plane, at - self._zeros(plane) if bit else at, bit)
        return at

    def decode(self) -> np.ndarray:
        """The whole sequence, rebuilt plane by plane from the last one."""
        kind = np.uint16 if self.width <= 16 else np.uint32
        ids = np.zeros(self.n, kind)
        for plane in range(self.width - 1, -1, -1):
            ones = np.unpackbits(self._words[plane].view(np.uint8), count=self.n, bitorder="little").view(bool)
            zeros = self._zeros(plane)
            above = np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | kind(1 << (self.width - 1 - plane))
            ids = above
        return ids
