"""Texts of an Arrow batch as numpy arrays: bytes, word hashes, byte n-grams.

Everything here depends on one document's bytes only, never on its
neighbours in the batch, so results do not change with partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAD = b"\0\0\0\0"  # between documents, so that no n-gram spans two of them

_rng = np.random.default_rng(20240607)
_BYTE_AT = _rng.integers(0, 2**64, size=64 * 256, dtype=np.uint64)  # one value for each byte at each place of a word

_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of a common 64-bit hash)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def row_slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``max_bytes`` of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield start, stop
        start = stop


class TextBlock:
    """The bytes of some documents in one array. A null text is empty."""

    def __init__(self, texts: pa.Array):
        rows = [b"" if x is None else x for x in texts.cast(pa.large_binary()).to_pylist()]
        self.n = len(rows)
        self.data = np.frombuffer(PAD.join([*rows, b""]), np.uint8)
        self.sizes = np.fromiter(map(len, rows), np.int64, self.n)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes + len(PAD))])[:-1].astype(np.int64)

    def words(self, fold_case: bool = True, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
        """A 64-bit hash for each word (letters, digits, bytes from 128 up), and
        how many words each document has. For every length in ``prefixes``
        follow the hashes of the words' first so many bytes, 0 for shorter words."""
        data = _LOWER[self.data] if fold_case else self.data
        at = np.flatnonzero(_IS_WORD[data])
        if not len(at):
            return np.zeros(0, np.uint64), np.zeros(self.n, np.int64), *[np.zeros(0, np.uint64)] * len(prefixes)
        begins = np.flatnonzero(np.concatenate([[True], np.diff(at) > 1]))
        lengths = np.diff(np.append(begins, len(at)))
        place = np.arange(len(at)) - np.repeat(begins, lengths)
        summed = np.cumsum(_BYTE_AT[((place & 63) << 8) + data[at]])  # wraps around, as do differences
        before = np.where(begins > 0, summed[begins - 1], np.uint64(0))
        counts = np.diff(np.searchsorted(at[begins], np.append(self.starts, len(self.data))))
        parts = [
            np.where(lengths >= n, mix(summed[np.minimum(begins + n, len(at)) - 1] - before + np.uint64(n)), np.uint64(0))
            for n in prefixes
        ]
        return mix(summed[begins + lengths - 1] - before), counts, *parts

    def ngrams(self, n: int) -> np.ndarray:
        """A 32-bit value for the ``n`` bytes (4 at most) from each byte on, pads
        included; document i has those from starts[i] to starts[i] + sizes[i]."""
        wide = np.append(self.data, np.zeros(n, np.uint8)).astype(np.uint32)
        value = wide[: len(self.data)].copy()
        for i in range(1, n):
            value |= wide[i : i + len(self.data)] << np.uint32(8 * i)
        return value


def sums_by_row(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum runs of ``counts`` consecutive values; empty runs give 0."""
    out = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    full = counts > 0
    if full.any():
        out[full] = np.add.reduceat(values, (np.cumsum(counts) - counts)[full], axis=0)
    return out
