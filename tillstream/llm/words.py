"""Hashes of the words and word shingles of many texts at once, on Arrow columns.

A word is a run of bytes other than ASCII white space.  All functions work on whole texts; a batch is cut into
groups of texts of about ``GROUP_BYTES``, so that memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1 << 20
SHINGLE_WORDS = 5

_RANDOM = np.random.default_rng(20_231)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_WORD_FACTORS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@cache
def _group_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for one group; only processes that hash words build them."""
    return _powers(_BASE, GROUP_BYTES + 1), _powers(pow(_BASE, -1, 2**64), GROUP_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array and their offsets in it; a null counts as an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def text_groups(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive texts; a null counts as an empty text.

    ``offsets`` has one entry more than there are rows and starts at 0.  A group holds at most ``group_bytes``,
    or a single longer text.
    """
    data, ends = text_bytes(column)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(ends, ends[first] + group_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[ends[first]:ends[end]], ends[first:end + 1] - ends[first]
        first = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a text's border ends a word."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_IS_SPACE[data], out=inside[:-1])
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    starts[borders] |= inside[borders]
    ends = inside[:-1] & ~inside[1:]
    ends[borders - 1] |= inside[borders - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes wherever they stand."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):  # spans of about one group of bytes at a time
        base = int(starts[at])
        upto = max(int(np.searchsorted(ends, base + GROUP_BYTES, side="right")), at + 1)
        size = int(ends[upto - 1]) - base
        powers, inverses = _group_powers()
        if size > GROUP_BYTES:  # one span longer than a group
            powers, inverses = _powers(_BASE, size + 1), powers[:1]
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[base:base + size]] * powers[:size], out=sums[1:])
        s, e = starts[at:upto] - base, ends[at:upto] - base
        out[at:upto] = (sums[e] - sums[s]) * inverses[s]
        at = upto
    return mix(out)


def windows(words: np.ndarray, owners: np.ndarray, n_texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each run of ``size`` words; a shorter text, if it has words, is one run."""
    counts = np.bincount(owners, minlength=n_texts)
    left = np.cumsum(counts)[owners] - np.arange(len(words))  # words from here to the end of the text
    padded = np.concatenate([words, np.zeros(size - 1, dtype=np.uint64)])
    hashes = words * _WORD_FACTORS[0]
    for k in range(1, size):
        hashes += padded[k:k + len(words)] * _WORD_FACTORS[k] * (left > k)
    keep = (left >= size) | ((left == counts[owners]) & (left > 0))
    return mix(hashes[keep]), owners[keep]


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every shingle of ``size`` words, in text order."""
    starts, ends = word_bounds(data, offsets)
    owners = np.searchsorted(offsets, starts, side="right") - 1
    return windows(span_hashes(data, starts, ends), owners, len(offsets) - 1, size)
