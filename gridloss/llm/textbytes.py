"""Texts of an Arrow batch as flat byte arrays, with words and rolling hashes over them.

Operators that look at every byte or word of a corpus work on these arrays inside their
tasks.  Batches are cut into slices of a few megabytes, so a task's memory does not
depend on how many rows Spark hands it; only a single document longer than a slice is
taken whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

# Word separators: space and the bytes 0x09 to 0x0D.
SPACE = np.zeros(256, bool)
SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True

_RANDOM = np.random.default_rng(20240229)
_SYMBOLS = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


class Texts(NamedTuple):
    """A slice of a batch: its first row, where each text starts, and all bytes."""

    row: int
    offsets: np.ndarray
    data: np.ndarray


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """Consecutive rows with at most ``most`` bytes together; NULL is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield Texts(row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]])
        row = end


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next slice."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        kept = _powers[base] = np.cumprod(steps)
    return kept[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hash` takes the hash of any run of ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run [start, end); equal runs have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(sums))[starts])


def byte_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(_SYMBOLS[data])


class Words(NamedTuple):
    """Byte spans of words; ``first[i]`` is the first word of text i, with one more at the end."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(texts: Texts) -> Words:
    """Maximal runs of non-separators; a word never crosses from one text to the next."""
    offsets, data = texts.offsets, texts.data
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] |= inside[edges]
    edges = edges[edges > 0]
    ends[edges - 1] |= inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, every other byte as it is."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    return span_hash(byte_sums(data), words.starts, words.ends)


def window_owner(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows of ``size`` units inside each text: their start units and their texts."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) - before[owner] + first[:-1][owner], owner
