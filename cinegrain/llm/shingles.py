"""Hashed word shingles of a text, computed with array operations.

Words are runs of bytes other than space and U+0009 to U+000D, with A-Z in
lower case. A word's hash is a polynomial in 2**64 over random values of its
bytes, taken from running sums over the whole text, so no word is handled on
its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Bytes hashed together; a slice ends at the next space.
SLICE_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_VALUES = np.random.default_rng(5).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The factor's powers, and their inverses, from exponent 0 on."""
    def row(factor: int) -> np.ndarray:
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return row(_FACTOR), row(pow(_FACTOR, -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _slices(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    start = 0
    while start < len(data):
        end = start + SLICE_BYTES
        while end < len(data) and not _IS_SPACE[data[end]]:
            end += 1
        yield start, data[start:end]
        start = end


def words(text: bytes, opens: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of the text: its 64-bit hash, first byte and end. A word
    also starts at each byte marked in ``opens``."""
    found = [(np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))]
    for offset, data in _slices(np.frombuffer(text, dtype=np.uint8)):
        outside = np.ones(len(data) + 2, dtype=bool)
        outside[1:-1] = _IS_SPACE[data]
        edges = np.flatnonzero(outside[1:] != outside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if opens is not None:
            inner = 1 + np.flatnonzero(opens[offset + 1:offset + len(data)] & ~outside[1:-2] & ~outside[2:-1])
            starts, ends = np.sort(np.append(starts, inner)), np.sort(np.append(ends, inner))
        hashes = _mixed(run_hashes(_VALUES[data], starts, ends))
        found.append((hashes, starts + offset, ends + offset))
    return tuple(np.concatenate(part) for part in zip(*found))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each start and end."""
    powers, inverses = _powers(1 << max(17, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverses[starts]


def shingle_set(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words. A shorter text
    is one shingle; a text without words has none.

    Hashes have 48 bits: two sets of a thousand shingles then agree by chance
    on one in about one pair of 300 million, and a shuffle is a fifth smaller
    than with 64."""
    own, _, _ = words(text)
    if not len(own):
        return own
    runs = max(1, len(own) - width + 1)
    hashes = np.full(runs, min(len(own), width), dtype=np.uint64)
    for k in range(min(len(own), width)):
        hashes = hashes * np.uint64(_FACTOR) + own[k:k + runs]
    return np.unique(_mixed(hashes) >> np.uint64(16))
