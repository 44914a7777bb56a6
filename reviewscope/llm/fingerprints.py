"""Vectorised fingerprints of words, windows and byte strings, computed over whole Arrow batches.

All hashes are polynomial sums modulo 2**64 over random per-byte values, finished with a bit
mixer. They depend on content alone, so every executor computes the same values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 250_000

_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_BYTE_VALUES = _BYTE_VALUES.copy()
_WORD_BYTE_VALUES[list(SPACES)] = 0
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept between batches."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + 65_536), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Weighted prefix sums from which ``span_hash`` reads the hash of any span in O(1)."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=out[1:])
    return out


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for arrays of spans; equal content gives equal hashes."""
    inverse = powers(_INVERSE, len(sums))
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """``span_hash`` of the ``size`` values from each position on."""
    sums = prefix_sums(values)
    n = max(len(values) - size + 1, 0)
    return mix((sums[size:size + n] - sums[:n]) * powers(_INVERSE, n) + np.uint64(size))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


class Words:
    """The words of several texts: hashes, byte ranges in ``data``, and each text's word range."""

    def __init__(self, texts: list[bytes], lower: bool = False):
        joined = b" ".join(texts) + b" "
        self.data = joined.lower() if lower else joined  # bytes.lower() changes A-Z only
        buf = np.frombuffer(self.data, dtype=np.uint8)
        space = _IS_SPACE[buf]
        edges = np.flatnonzero(np.diff(space.view(np.int8), prepend=np.int8(1), append=np.int8(1)))
        self.starts, self.ends = edges[0::2], edges[1::2]
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.text_starts = np.concatenate([[0], np.cumsum(lengths + 1)])
        self.first = np.searchsorted(self.starts, self.text_starts)
        if len(self.starts):
            weighted = _WORD_BYTE_VALUES[buf] * powers(_BASE, len(buf))
            sums = np.add.reduceat(weighted, self.starts)
            self.hashes = mix(sums * powers(_INVERSE, len(buf))[self.starts])
        else:
            self.hashes = np.zeros(0, dtype=np.uint64)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they lie in one text."""
        hashes = window_hashes(self.hashes, size)
        last = np.repeat(self.first[1:], np.diff(self.first))[: len(hashes)]
        return hashes, np.arange(size, size + len(hashes)) <= last


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts as UTF-8, nulls empty) in chunks of about ``limit`` bytes, so working
    arrays stay small; one longer text is a chunk of its own."""
    values = column.cast(pa.large_binary())
    chunk, size, first = [], 0, 0
    for row, value in enumerate(values):
        text = value.as_py() or b""
        if chunk and size + len(text) > limit:
            yield first, chunk
            chunk, size, first = [], 0, row
        chunk.append(text)
        size += len(text)
    if chunk:
        yield first, chunk


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    have, out = 1, values
    while have * 2 <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    if have < width:
        out = np.minimum(out[: len(out) - (width - have)], out[width - have:])
    return out


_LOW = np.uint64(0xFFFFFFFF)


def anchored_runs(parts: np.ndarray, width: int, valid: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split window positions into runs that share an anchor.

    ``parts`` holds the hash of the short part that starts at each position; window j covers the
    ``width`` parts from j on. Its anchor is the leftmost part with the smallest hash, which
    depends on the window's content alone: equal windows have equal anchors, wherever they stand.
    ``valid`` says which windows exist (lie within one text). Returns, per run, the first
    window, the number of windows and the anchor's hash.
    """
    packed = (parts & ~_LOW) | np.arange(len(parts), dtype=np.uint64)
    anchor = (sliding_min(packed, width) & _LOW).astype(np.int64)[: len(valid)]
    index = np.flatnonzero(valid)
    if not len(index):
        return index, index, np.zeros(0, dtype=np.uint64)
    at = anchor[index]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 0) | (np.diff(index) != 1)]))
    return index[new], np.diff(np.append(new, len(index))), parts[at[new]]


def as_long(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)
