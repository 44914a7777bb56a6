"""Numbers that describe a text's form: characters, words, repetition and lines.

All are computed for a whole Arrow batch at once, byte by byte; letters beyond ASCII count once per
UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 8_000_000

_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:", "loud": b"!?",
            "symbol": b"#*$%&|<>@^~=+_/\\{}[]", "space": b" \t\n\x0b\x0c\r"}
_CLASS = np.zeros(256, dtype=np.uint8)
for _i, _letters in enumerate(_CLASSES.values(), 1):
    _CLASS[list(_letters)] = _i
_CLASS[0x80:0xC0] = len(_CLASSES) + 1  # further bytes of a character
_SPACE = list(_CLASSES).index("space") + 1

MEASURES = ["length", "upper", "digit", "stop", "loud", "symbol", "word_length", "distinct_words", "repeated_pairs",
            "line_words", "distinct_lines", "longest_word", "symbol_words", "capital_words"]


def _spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    padded = np.zeros(len(inside) + 2, dtype=np.int8)
    padded[1:-1] = inside
    edges = np.flatnonzero(np.diff(padded))
    return edges[::2], edges[1::2]


def _numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number per span, equal for equal bytes."""
    inside = np.zeros(len(data) + 1, dtype=np.int32)
    inside[starts] += 1
    inside[ends] -= 1
    body = data[np.cumsum(inside[:-1]) > 0]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(body))])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def _distinct(home: np.ndarray, value: np.ndarray, texts: int) -> np.ndarray:
    """How many different values each text has."""
    if not len(home):
        return np.zeros(texts)
    order = np.lexsort((value, home))
    home, value = home[order], value[order]
    new = np.concatenate([[True], (home[1:] != home[:-1]) | (value[1:] != value[:-1])])
    return np.bincount(home[new], minlength=texts)


def measures(texts: list[bytes]) -> np.ndarray:
    """One row of ``MEASURES`` per text; shares of nothing are 0."""
    n = len(texts)
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    kind = _CLASS[data]
    home = np.repeat(np.arange(n), np.diff(ends, prepend=0))
    by_kind = np.bincount(home * 8 + kind, minlength=8 * n).reshape(n, 8)
    chars = by_kind.sum(axis=1) - by_kind[:, _SPACE] - by_kind[:, len(_CLASSES) + 1]

    start, end = _spans(kind != _SPACE)
    words_home = home[start] if len(start) else np.zeros(0, dtype=np.int64)
    words = np.bincount(words_home, minlength=n)
    number = _numbers(data, start, end)
    same = words_home[1:] == words_home[:-1]
    pairs = np.bincount(words_home[1:][same], minlength=n)
    pair = number[:-1][same] * (number.max(initial=0) + 1) + number[1:][same]
    longest = np.zeros(n)
    np.maximum.at(longest, words_home, end - start)
    last = kind[end - 1] if len(end) else kind[:0]
    capital = kind[start] == 1 if len(start) else start

    line_start, line_end = _spans(data != 10)
    lines_home = home[line_start] if len(line_start) else np.zeros(0, dtype=np.int64)
    lines = np.bincount(lines_home, minlength=n)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    columns = {"length": np.log1p(words), "word_length": share(chars, words), "distinct_words": share(_distinct(words_home, number, n), words),
               "repeated_pairs": share(pairs - _distinct(words_home[1:][same], pair, n), pairs), "line_words": np.log1p(share(words, lines)),
               "distinct_lines": share(_distinct(lines_home, _numbers(data, line_start, line_end), n), lines), "longest_word": np.log1p(longest),
               "symbol_words": share(np.bincount(words_home[(last == 4) | (last == 5)], minlength=n), words),
               "capital_words": share(np.bincount(words_home, weights=capital, minlength=n), words)}
    for i, name in enumerate(_CLASSES, 1):
        columns[name] = share(by_kind[:, i], chars)
    return np.stack([columns[m] for m in MEASURES], axis=1).astype(float)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.cumsum(batch.column("size").to_numpy(zero_copy_only=False)) // BATCH_BYTES
        for at, end in zip(*_runs_of_equal(sizes)):
            part = batch.slice(at, end - at)
            found = measures(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("row_id"), pa.array(list(found), pa.list_(pa.float64()))], names=["row_id", "measures"])


def _runs_of_equal(values: np.ndarray) -> tuple[list[int], list[int]]:
    cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return ([], []) if not len(values) else (cuts[:-1], cuts[1:])


def text_measures(documents: DataFrame) -> DataFrame:
    """(doc_id, measures) of every row; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = documents.select(F.col("doc_id").cast("long").alias("row_id"), text.alias("text"), F.octet_length(text).cast("long").alias("size"))
    return rows.mapInArrow(_rows, "row_id long, measures array<double>").withColumnRenamed("row_id", "doc_id")
