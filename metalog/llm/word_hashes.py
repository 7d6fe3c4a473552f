"""Hashes of words and of runs of words, computed for a whole text at once."""

from __future__ import annotations

import functools

import numpy as np

BLANKS = b" \t\n\x0b\f\r"
#: Bytes, or runs of words, hashed at once; a longer text is taken in parts, cut between words.
PART = 1 << 20
_BASE = 0x9E3779B97F4A7C15


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, and whether the byte is white space."""
    numbers = np.random.Generator(np.random.PCG64(20240501)).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
    return numbers, np.isin(np.arange(256), list(BLANKS))


def _table_size(count: int) -> int:
    """Numbers of powers to keep: one table serves all but the longest texts."""
    return 1 << max(17, count.bit_length())


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(text: bytes) -> np.ndarray:
    """One number for each word (bytes between white space), equal for equal words everywhere."""
    parts, start = [], 0
    while start < len(text):
        stop = start + PART
        while stop < len(text) and text[stop] not in BLANKS:
            stop += 1
        parts.append(_hash_part(text[start:stop]))
        start = stop
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _hash_part(text: bytes) -> np.ndarray:
    numbers, blank = _tables()
    raw = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(blank[raw], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(_table_size(len(raw)))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(numbers[raw] * powers[: len(raw)], out=sums[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + lengths)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """One number for each run of ``length`` consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if n > PART:
        return np.concatenate([hash_runs(words[i : i + PART + length - 1], length) for i in range(0, n, PART)])
    powers, inverse = _powers(_table_size(len(words)))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[: len(words)], out=sums[1:])
    return mix((sums[length:] - sums[:n]) * inverse[:n] * np.uint64(_BASE))
