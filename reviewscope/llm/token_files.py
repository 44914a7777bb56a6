"""Token-id files compressed by a grammar: frequent id pairs become new symbols, again and again.

A file row is a block of whole documents in doc_id order. Within a block, each round replaces the
most frequent pairs of neighbouring symbols by nonterminals, until no pair is frequent; pairs never
reach across documents.
The row stores the rules, the length every nonterminal expands to, the remaining symbols, and
per document its id, its first symbol and its number of tokens. So one document is decoded
from its own symbols alone, and a token range by walking expansion lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.llm.tokens import encoder, vocabulary_path
from reviewscope.operators.ordering import broadcast_if_small
from reviewscope.session import new_work_path
from reviewscope.sources.tables import read_table

END_ID = 2
BLOCK_TOKENS = 1 << 20
RULES_PER_ROUND = 4000
MIN_PAIRS = 8

FILE_SCHEMA = ("part int, block int, n_tokens long, first_rule long, rules binary, expansions binary, symbols binary, "
               "symbol_bytes int, alphabet binary, doc_ids array<bigint>, doc_symbols array<bigint>, doc_tokens array<bigint>")


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)


def compress(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """(symbols, rules, first nonterminal, start of each document in symbols)."""
    first_rule = int(ids.max()) + 1 if len(ids) else 0
    symbols, rules = ids.astype(np.uint64), []
    is_start = np.zeros(len(symbols), dtype=bool)
    is_start[starts] = True
    while True:
        pairs = (symbols[:-1] << np.uint64(32)) | symbols[1:]
        ordered = np.sort(pairs[~is_start[1:]])
        if not len(ordered):
            break
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
        counts, values = np.diff(edges), ordered[edges[:-1]]
        chosen = np.argsort(-counts, kind="stable")[:RULES_PER_ROUND]
        chosen = np.sort(values[chosen[counts[chosen] >= MIN_PAIRS]])
        if not len(chosen):
            break
        # A small table turns most other pairs away before the exact lookup.
        listed = np.zeros(1 << 18, dtype=bool)
        listed[_slot(chosen)] = True
        match = np.flatnonzero(listed[_slot(pairs)] & ~is_start[1:])
        at = np.minimum(np.searchsorted(chosen, pairs[match]), len(chosen) - 1)
        exact = chosen[at] == pairs[match]
        match, at = match[exact], at[exact]
        # Of overlapping matches every second one goes, counted from the left.
        run = np.maximum.accumulate(np.where(np.diff(match, prepend=-2) != 1, np.arange(len(match)), 0))
        free = (np.arange(len(match)) - run) % 2 == 0
        match, at = match[free], at[free]
        symbols[match] = np.uint64(first_rule + sum(map(len, rules))) + at.astype(np.uint64)
        keep = np.ones(len(symbols), dtype=bool)
        keep[match + 1] = False
        symbols, is_start = symbols[keep], is_start[keep]
        rules.append(chosen)
    merged = np.concatenate(rules) if rules else np.zeros(0, dtype=np.uint64)
    return symbols, merged, first_rule, np.flatnonzero(is_start)


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of ids each nonterminal stands for; rules only mention earlier ones."""
    lengths = np.ones(len(rules), dtype=np.int64)
    left, right = (rules >> np.uint64(32)).astype(np.int64) - first_rule, (rules & np.uint64(0xFFFFFFFF)).astype(np.int64) - first_rule
    while True:
        new = np.where(left < 0, 1, lengths[np.maximum(left, 0)]) + np.where(right < 0, 1, lengths[np.maximum(right, 0)]) if len(rules) else lengths
        if (new == lengths).all():
            return lengths
        lengths = new


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    symbols = symbols.astype(np.int64)
    left, right = (rules >> np.uint64(32)).astype(np.int64), (rules & np.uint64(0xFFFFFFFF)).astype(np.int64)
    while True:
        inner = symbols >= first_rule
        if not inner.any():
            return symbols.astype("<u4")
        at = np.cumsum(1 + inner) - 1 - inner
        out = np.empty(len(symbols) + int(inner.sum()), dtype=np.int64)
        out[at] = np.where(inner, left[np.where(inner, symbols - first_rule, 0)], symbols)
        out[at[inner] + 1] = right[symbols[inner] - first_rule]
        symbols = out


def expand_range(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int, first: int, last: int) -> np.ndarray:
    """The ids from ``first`` up to ``last`` of all that ``symbols`` stand for; no others are decoded.

    ``lengths`` is the result of ``expansion_lengths``.
    """
    symbols = symbols.astype(np.int64)
    while True:
        sizes = np.ones(len(symbols), dtype=np.int64)
        inner = symbols >= first_rule
        sizes[inner] = lengths[symbols[inner] - first_rule]
        ends = np.cumsum(sizes)
        last = min(last, int(sizes.sum()))
        if first >= last:
            return np.zeros(0, dtype="<u4")
        a, b = np.searchsorted(ends, first, side="right"), np.searchsorted(ends, last) + 1
        before, after = first - int(ends[a] - sizes[a]), int(ends[b - 1]) - last
        symbols, first, last = symbols[a:b], before, before + last - first
        if not before and not after:
            return expand(symbols, rules, first_rule)
        # Symbols that reach beyond the range are taken apart, one level at a time.
        parts = [[s] for s in (symbols[0], symbols[-1])]
        for k, beyond in enumerate((before, after)):
            if beyond or (len(symbols) == 1 and before + after):
                rule = int(rules[parts[k][0] - first_rule])
                parts[k] = [rule >> 32, rule & 0xFFFFFFFF]
        symbols = np.array([*parts[0], *symbols[1:-1], *(parts[1] if len(symbols) > 1 else [])], dtype=np.int64)


def _block(part: int, number: int, doc_ids: list, encoded: list[bytes]) -> pa.RecordBatch:
    tokens = np.array([len(e) // 4 for e in encoded], dtype=np.int64)
    ids = np.frombuffer(b"".join(encoded), dtype="<u4")
    symbols, rules, first_rule, starts = compress(ids, np.cumsum(tokens) - tokens)
    alphabet, small = np.unique(symbols), 4
    if len(alphabet) <= 1 << 16:  # two bytes a symbol suffice with an alphabet of the block's own
        symbols, small = np.searchsorted(alphabet, symbols), 2
    else:
        alphabet = alphabet[:0]
    values = [part, number, len(ids), first_rule, rules.astype("<u8").tobytes(), expansion_lengths(rules, first_rule).astype("<u4").tobytes(),
              symbols.astype(f"<u{small}").tobytes(), small, alphabet.astype("<u4").tobytes(), doc_ids, starts.tolist(), tokens.tolist()]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int32(), pa.binary(), *[pa.list_(pa.int64())] * 3]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=[c.split()[0] for c in FILE_SCHEMA.split(", ")])


def write_token_files(documents: DataFrame, out: str, path: str | None = None, end_id: int = END_ID) -> None:
    """Write all texts as compressed id blocks, in ascending doc_id order (rows without one first).

    Every text, null and empty ones included, ends with ``end_id``. Repeated rows are written as
    often as they occur. ``out`` must not exist yet.
    """
    path, end = path or vocabulary_path(), np.array([end_id], dtype="<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, part, number = encoder(path).encode, TaskContext.get().partitionId(), 0
        doc_ids, encoded, total = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                encoded.append(encode(text.as_py() or "") + end)
                total += len(encoded[-1]) // 4
                if total >= BLOCK_TOKENS:
                    yield _block(part, number, doc_ids, encoded)
                    doc_ids, encoded, total, number = [], [], 0, number + 1
        if doc_ids:
            yield _block(part, number, doc_ids, encoded)

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").orderBy("doc_id", F.md5("text"))
    ordered.mapInArrow(rows, FILE_SCHEMA).write.option("compression", "zstd").parquet(out)


def _own_symbols(block: dict, index: int) -> np.ndarray:
    symbols = np.frombuffer(block["symbols"], dtype=f"<u{block['symbol_bytes']}")
    starts = block["doc_symbols"]
    own = symbols[starts[index]:starts[index + 1] if index + 1 < len(starts) else None]
    if block["symbol_bytes"] == 2:
        own = np.frombuffer(block["alphabet"], dtype="<u4")[own]
    return own


def read_document(block: dict, index: int) -> np.ndarray:
    """The ids of one document of a file row, decoded from its own symbols alone."""
    return expand(_own_symbols(block, index), np.frombuffer(block["rules"], dtype="<u8"), block["first_rule"])


def read_token_range(block: dict, index: int, first: int, last: int) -> np.ndarray:
    """The ids from ``first`` up to ``last`` of one document of a file row, as far as it has them."""
    rules, lengths = np.frombuffer(block["rules"], dtype="<u8"), np.frombuffer(block["expansions"], dtype="<u4")
    return expand_range(_own_symbols(block, index), rules, lengths, block["first_rule"], first, last)


def _document_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            symbols = np.frombuffer(row["symbols"], dtype=f"<u{row['symbol_bytes']}")
            if row["symbol_bytes"] == 2:
                symbols = np.frombuffer(row["alphabet"], dtype="<u4")[symbols]
            data = memoryview(expand(symbols, np.frombuffer(row["rules"], dtype="<u8"), row["first_rule"]).tobytes())
            tokens = np.array(row["doc_tokens"], dtype=np.int64)
            ends = np.cumsum(tokens)
            crc = [zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), tokens.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(ends - tokens + row["start"]), pa.array(tokens), pa.array(crc, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 over its decoded ids."""
    blocks = spark.read.schema(FILE_SCHEMA).parquet(path)
    # Blocks are numbered within their part; only one total per part is summed in a single task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
             .select(F.col("part"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start")))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.select("part", "block", "n_tokens").withColumn("start", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
              .join(parts, "part").select("part", "block", (F.col("start") + F.col("part_start")).alias("start")))
    # One small row per million tokens: the blocks themselves are shuffled only beyond the bound.
    return (blocks.drop("expansions", "doc_symbols").join(broadcast_if_small(starts, 1_000_000), ["part", "block"])
            .mapInArrow(_document_rows, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files, and read back where each one's ids stand."""
    out = new_work_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), out)
    return read_token_files(spark, out)
