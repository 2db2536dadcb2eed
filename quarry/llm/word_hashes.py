"""Vectorised 64-bit hashes of words and word sequences.

A word is a maximal run of bytes other than the space and 0x09 to 0x0D. Hashes
depend on the bytes alone, so all tasks and runs give a word the same hash.
"""

from __future__ import annotations

import numpy as np
import xxhash

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# Sums of powers tell all shorter words apart in practice, but not some patterned longer ones.
_LONG_WORD = 64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, out=out)


class SequenceHasher:
    """Hashes of ranges of a value array by prefix sums; keeps its power tables."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def ranges(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per range ``values[start:end]``, the same wherever it stands."""
        if len(self.up) <= len(values):
            size = 2 * len(values)
            self.up, self.down = _powers(_BASE, size), _powers(_INVERSE, size)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values + np.uint64(1)) * self.up[:len(values)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts]
                   + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[bytes], hasher: SequenceHasher) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts in order, and each text's first word
    index followed by the total."""
    joined = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    space = _SPACE[joined]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
    hashes = hasher.ranges(joined.astype(np.uint64), starts, ends)
    for i in np.flatnonzero(ends - starts > _LONG_WORD).tolist():
        hashes[i] = xxhash.xxh64_intdigest(joined[starts[i]:ends[i]])
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, width: int,
                   hasher: SequenceHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word shingles of each text (a shorter text: its whole
    sequence; no words: none), and each text's first shingle index and the total."""
    counts = np.diff(firsts)
    n = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    at = np.concatenate([[0], np.cumsum(n)])
    starts = np.arange(at[-1]) + np.repeat(firsts[:-1] - at[:-1], n)
    ends = np.minimum(starts + width, np.repeat(firsts[1:], n))
    return hasher.ranges(words, starts, ends), at
