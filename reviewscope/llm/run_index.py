"""A run-length index of repetitive strings: which windows of them occur more than once.

The suffixes of the joined strings are sorted and turned into a Burrows-Wheeler transform. In
repetitive text that transform has few runs of equal letters, and only at the ends of runs does
the length a suffix shares with its neighbour have to be measured; these are the samples. From
one sample to the next, in text order, the shared length falls by exactly one per position, so
all matching statistics stream from the samples.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 0xFF  # never part of UTF-8


def sorted_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Suffix order by at least ``depth`` bytes, and each position's rank by 8, 16, 32, ... bytes."""
    n = len(data)
    key = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        key = (key[:-width] << np.uint64(8 * width)) | key[width:]
    key, span, ranks = key[:n], 8, []
    while True:
        order = np.argsort(key)
        changed = np.diff(key[order]) != 0
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(changed)])
        ranks.append((span, rank))
        if span >= depth or changed.all():
            break
        after = np.zeros(n, dtype=np.int64)
        after[:-span] = rank[span:] + 1
        key, span = (rank << 32) | after, 2 * span
    # Equal suffixes keep text order, so neighbours stay neighbours one letter earlier.
    return np.sort((rank << 32) | np.arange(n)) & 0xFFFFFFFF, ranks


def shared_lengths(data: np.ndarray, ranks: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of the suffixes at a and b."""
    n, shared = len(data), np.zeros(len(a), dtype=np.int64)

    def same(values):
        inside = np.maximum(a, b) + shared < n
        return inside & (values[np.minimum(a + shared, n - 1)] == values[np.minimum(b + shared, n - 1)])

    for span, rank in reversed(ranks):
        shared += span * same(rank)
    going = np.ones(len(a), dtype=bool)
    for _ in range(7):
        going &= same(data)
        shared += going
    return shared


def matching_lengths(strings: list[bytes]) -> np.ndarray:
    """For each position of the joined strings (one separator after each), the length of the
    longest match that starts there and also starts elsewhere, within single strings."""
    data = np.frombuffer(b"".join(s + b"\xff" for s in strings), dtype=np.uint8)
    n = len(data)
    order, ranks = sorted_suffixes(data, max(map(len, strings)) + 1)
    before = data[order - 1]
    before[order == 0] = SEPARATOR
    ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == SEPARATOR)) + 1
    upper, lower = order[ends - 1], order[ends]
    lengths = np.fromiter(map(len, strings), dtype=np.int64, count=len(strings))
    left = np.repeat(np.cumsum(lengths + 1) - 1, lengths + 1) - np.arange(n)
    sample = np.minimum(shared_lengths(data, ranks, upper, lower), left[lower])
    longest = np.zeros(n, dtype=np.int64)
    at = np.arange(n)
    for places, alone in ((lower, order[0]), (upper, order[-1])):
        value, known = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=bool)
        value[places], known[places], known[alone] = sample, True, True
        last = np.maximum.accumulate(np.where(known, at, 0))
        np.maximum(longest, value[last] - (at - last), out=longest)
    return longest
