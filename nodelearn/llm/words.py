"""Words of UTF-8 text columns as 64-bit hashes, computed for a whole Arrow batch at once.

Equal words have equal hashes. Two different words share one with a chance of
about 2^-58, so counts and matches on hashes are treated as exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**64, 256, np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = _BYTE_CODES[_LOWER]  # A-Z hash like a-z
_POWERS: dict[str, np.ndarray] = {}


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A mask over the 256 byte values, true inside the inclusive ranges."""
    mask = np.zeros(256, bool)
    for low, high in ranges:
        mask[low : high + 1] = True
    return mask


# Everything but the six ASCII white-space characters.
VISIBLE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
# Digits, letters and every character outside ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(name: str, base: int, n: int) -> np.ndarray:
    have = _POWERS.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        have = _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


@dataclass
class Words:
    """Word hashes of a batch; text i owns hashes[first[i] : first[i + 1]]."""

    hashes: np.ndarray
    first: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def hash_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Split each text into maximal runs of ``word_bytes`` and hash them, A-Z as a-z; null has no words."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return Words(np.zeros(0, np.uint64), np.zeros(1, np.int64))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    hashes, counts = [], np.zeros(len(texts), np.int64)
    # Blocks of about a megabyte stay in the processor's cache.
    cuts = np.unique(np.r_[0, np.searchsorted(offsets, np.arange(1 << 20, offsets[-1], 1 << 20)), len(texts)])
    for a, b in zip(cuts[:-1], cuts[1:]):
        block, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        inside = word_bytes[block]
        begins, ends = inside.copy(), np.append(~inside[1:], True) & inside
        begins[1:] &= ~inside[:-1]
        edges = at[1:-1][at[1:-1] < len(block)]
        edges = edges[edges > 0]
        begins[edges] |= inside[edges]
        ends[edges - 1] |= inside[edges - 1]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_CODES[block] * _powers("up", _BASE, len(block)), out=sums[1:])
        hashes.append(mix((sums[ends] - sums[begins]) * _powers("down", _INVERSE, len(block) + 1)[begins]))
        counts[a:b] = np.diff(np.searchsorted(begins, at))
    return Words(np.concatenate(hashes), np.r_[0, np.cumsum(counts)])


def grams(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive words, in order."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers("up", _BASE, len(words)), out=sums[1:])
    return mix((sums[k:] - sums[:n]) * _powers("down", _INVERSE, n) + np.uint64(k))
