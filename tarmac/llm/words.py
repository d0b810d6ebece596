"""Words and word shingles of whole Arrow text columns, computed on their UTF-8 bytes.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Words are compared by a 64-bit
hash that is the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once, so that the arrays beside it stay small.
SLICE_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_PLACES = np.random.default_rng(7).integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)

_EXACT = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_EXACT[SPACES] = 0
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2 ** 64."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out


_UP, _DOWN = _powers(_BASE, SLICE_BYTES * 2), _powers(_INVERSE, SLICE_BYTES * 2)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about SLICE_BYTES of text; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


class Texts:
    """The bytes of a text column and where each text begins and ends; null counts as empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "").cast(pa.large_string())
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
        data = column.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[ends[0]: ends[-1]] if data else np.empty(0, np.uint8)
        self.bounds = ends - ends[0]

    def count(self, mask: np.ndarray, bounds: np.ndarray | None = None) -> np.ndarray:
        """How many marked bytes lie between each bound and the next."""
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return np.diff(total[self.bounds if bounds is None else bounds])

    def word_starts(self) -> np.ndarray:
        """Where each word begins."""
        inside = ~SPACES[self.data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = self.bounds[:-1][self.bounds[:-1] < len(first)]
        first[edges] = inside[edges]
        return np.flatnonzero(first)

    def words(self, fold: bool) -> tuple[np.ndarray, np.ndarray]:
        """A hash per word, and the bounds of each text among the words; fold lower-cases A-Z."""
        global _UP, _DOWN
        starts = self.word_starts()
        bounds = np.searchsorted(starts, self.bounds)
        if not len(starts):
            return np.empty(0, np.uint64), bounds
        if len(self.data) > len(_UP):
            _UP, _DOWN = _powers(_BASE, len(self.data)), _powers(_INVERSE, len(self.data))
        values = (_FOLDED if fold else _EXACT)[self.data]
        values *= _UP[: len(values)]
        # A word's last bytes may be followed by the next text's first word, which starts anew.
        return mixed(np.add.reduceat(values, starts) * _DOWN[starts]), bounds


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of size words; empty if there are fewer."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    n = len(words) - size + 1
    total = words[:n] * _PLACES[0]
    for k in range(1, size):
        total += words[k: k + n] * _PLACES[k]
    return mixed(total)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of size words as sorted hashes; of fewer words, all as one run."""
    if len(words) >= size:
        return np.unique(windows(words, size))
    return mixed(windows(words, len(words)) + np.uint64(len(words))) if len(words) else words
