"""Hashes of words and of runs of words, for many texts at a time.

Texts are hashed as one array of bytes, so numpy does the work of a loop over
words. Running sums of powers give the hash of any run as a difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
# The inverse of BASE modulo 2**64.
UNBASE = np.uint64(pow(int(BASE), -1, 2**64))
# Bytes of text hashed at once; a longer text is hashed alone.
CHUNK = 1 << 21

_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A") : ord("Z") + 1] += 32
_space = np.zeros(256, bool)
_space[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each start and end, the order counting."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(UNBASE, len(values) + 1)[starts])


def byte_codes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit value for each byte, from which :func:`runs` makes hashes."""
    return mix(np.arange(1, 257, dtype=np.uint64) * BASE)[_lower[data] if lower else data]


def words(data: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words in UTF-8 bytes: runs without ASCII
    white space. ``lower`` reads A to Z as a to z."""
    inside = np.concatenate(([False], ~_space[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, runs(byte_codes(data, lower), starts, ends)


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts in groups: number of the first, their bytes with a line break after
    each text, and where each begins. A null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1])
    first = 0
    while first < len(texts):
        fits = int(np.searchsorted(np.cumsum(sizes[first:]), CHUNK, "right"))
        last = first + max(1, fits)
        data = np.frombuffer(b"\n".join([*texts[first:last].to_pylist(), b""]), np.uint8)
        yield first, data, np.concatenate(([0], np.cumsum(sizes[first:last] + 1)))
        first = last
