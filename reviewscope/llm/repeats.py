"""Removing long byte strings that occur more than once anywhere in the corpus.

Every window of ``size`` bytes has an anchor: the leftmost of its shorter strings with the smallest
fingerprint. Equal windows have equal anchors, so the runs of windows that share an anchor are
the units that Spark groups. A run whose whole text occurs twice is repeated throughout. Where
runs with a common anchor differ, their texts go into a run-length index (``run_index``), whose
matching statistics say which of their windows occur again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.llm.copies import first_copies, keyed_documents
from reviewscope.llm.fingerprints import anchored_runs, as_long, byte_values, prefix_sums, span_hash, text_chunks, window_hashes
from reviewscope.llm.run_index import matching_lengths
from reviewscope.llm.storage import saved
from reviewscope.sources.tables import read_table

WINDOW_BYTES = 200
# Strings of one anchor indexed together; more are spread over several indexes, whose windows
# are then also compared with each other. Bounds a task's memory, never what is found.
INDEX_STRINGS = 4000
INDEX_BYTES = 500_000

# ``place`` packs a run's position: first byte (31 bits), windows (8 bits) and 24 bits of the
# text's fingerprint, which tell apart different texts that share an order_id.
_TAG = (1 << 24) - 1


def _tags(keys: pa.Array) -> np.ndarray:
    return np.fromiter((int(k[:6], 16) for k in keys.to_pylist()), dtype=np.int64, count=len(keys))


def _place(start, length, tag):
    return (start << 32) | (length << 24) | tag


def _run_rows(size: int):
    part = size // 2

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column("order_id").to_numpy(zero_copy_only=False), _tags(batch.column("text_key"))
            for row, texts in text_chunks(batch.column("text")):
                lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
                ends = np.cumsum(lengths)
                values = byte_values(np.frombuffer(b"".join(texts), dtype=np.uint8))
                windows = max(len(values) - size + 1, 0)
                valid = np.arange(size, size + windows) <= np.repeat(ends, lengths)[:windows]
                start, length, anchor = anchored_runs(window_hashes(values, part), size - part + 1, valid)
                doc = np.searchsorted(ends, start, side="right")
                run = span_hash(prefix_sums(values), start, start + length + size - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(as_long(anchor)), pa.array(as_long(run)), pa.array(ids[row + doc]),
                     pa.array(_place(start - (ends - lengths)[doc], length, tags[row + doc]))],
                    names=["anchor", "run", "order_id", "place"])
    return rows


def _string_rows(size: int):
    """The texts of the runs listed in ``open``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text, order_id, runs in zip(_tags(batch.column("text_key")), batch.column("text").cast(pa.large_binary()),
                                                 batch.column("order_id").to_pylist(), batch.column("open").to_pylist()):
                data = text.as_py()
                for run in runs:
                    place = run["place"]
                    if place & _TAG == key:
                        start, length = place >> 32, (place >> 24) & 255
                        out.append((run["anchor"], run["part"], order_id, place, data[start:start + length + size - 1]))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["anchor", "part", "order_id", "place", "string"])
    return rows


def _repeated_in_index(size: int):
    """Windows that occur again among the strings of one index; a part of an anchor is never cut."""
    def judged(ids, places, strings):
        lengths = matching_lengths(strings)
        first, out = 0, []
        for order_id, place, string in zip(ids, places, strings):
            hits = lengths[first:first + ((place >> 24) & 255)] >= size
            edges = np.flatnonzero(np.diff(hits.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
            for a, b in zip(edges[0::2].tolist(), edges[1::2].tolist()):
                out.append((order_id, _place((place >> 32) + a, b - a, place & _TAG)))
            first += len(string) + 1
        columns = list(zip(*out)) or [[], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["order_id", "place"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, places, strings, total, last = [], [], [], 0, None
        for batch in batches:
            for anchor, part, order_id, place, string in zip(*(c.to_pylist() for c in batch.columns)):
                if total >= INDEX_BYTES and (anchor, part) != last:
                    yield judged(ids, places, strings)
                    ids, places, strings, total = [], [], [], 0
                last = (anchor, part)
                ids.append(order_id)
                places.append(place)
                strings.append(string)
                total += len(string)
        if strings:
            yield judged(ids, places, strings)
    return rows


def _window_rows(size: int):
    """Fingerprints of the single windows of strings."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_chunks(batch.column("string")):
                place = batch.column("place").to_numpy(zero_copy_only=False)[row:row + len(texts)]
                order_id = batch.column("order_id").to_numpy(zero_copy_only=False)[row:row + len(texts)]
                length = (place >> 24) & 255
                offsets = np.cumsum([0] + [len(t) for t in texts])[:-1]
                within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                values = byte_values(np.frombuffer(b"".join(texts), dtype=np.uint8))
                start = np.repeat(offsets, length) + within
                windows = span_hash(prefix_sums(values), start, start + size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(as_long(windows)), pa.array(np.repeat(order_id, length)),
                     pa.array(_place(np.repeat(place >> 32, length) + within, np.ones_like(within), np.repeat(place & _TAG, length)))],
                    names=["window", "order_id", "place"])
    return rows


def _kept_rows(size: int):
    """Each text's bytes and how many of them the runs listed in ``repeats`` cover."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for tag, text, copies, places in zip(_tags(batch.column("text_key")), batch.column("text").cast(pa.large_binary()),
                                                 batch.column("copies").to_pylist(), batch.column("repeats")):
                data = text.as_py()
                spans = np.zeros((0, 2), dtype=np.int64)
                if copies > 1 and len(data) >= size:
                    spans = np.array([[0, len(data)]])
                elif places.is_valid and len(places):
                    place = places.values.to_numpy(zero_copy_only=False)
                    place = np.sort(place[(place & _TAG) == tag])
                    start, end = place >> 32, np.maximum.accumulate((place >> 32) + ((place >> 24) & 255) + size - 1)
                    new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]])) if len(start) else start
                    spans = np.stack([start[new], end[np.append(new[1:], len(start)) - 1]], axis=1) if len(start) else spans
                kept, at = [], 0
                for a, b in spans.tolist():
                    kept.append(data[at:a])
                    at = b
                kept.append(data[at:])
                out.append((len(data), int((spans[:, 1] - spans[:, 0]).sum()), len(spans), hashlib.sha256(b"".join(kept)).hexdigest()))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string())))],
                names=["text_key", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return rows


def repeated_strings(texts: DataFrame, size: int = WINDOW_BYTES) -> DataFrame:
    """(order_id, place) of every run of windows that also occur elsewhere in ``texts``
    (the result of ``first_copies``)."""
    runs = (texts.select("order_id", "text_key", "text")
            .mapInArrow(_run_rows(size), "anchor long, run long, order_id long, place long"))
    everything = (Window.unboundedPreceding, Window.unboundedFollowing)
    same_anchor = Window.partitionBy("anchor").orderBy("run").rowsBetween(*everything)
    same_run = Window.partitionBy("anchor", "run")
    judged = (runs.withColumn("differ", F.min("run").over(same_anchor) != F.max("run").over(same_anchor))
              .withColumn("n", F.count(F.lit(1)).over(same_run))
              .withColumn("first", F.min(F.struct("order_id", "place")).over(same_run))
              .where(F.col("differ") | (F.col("n") > 1)))
    # One run speaks for all with the same text.
    speaks = F.col("differ") & (F.struct("order_id", "place") == F.col("first"))
    # Both kinds of runs leave in one list per text: plans that use either need the same windows
    # over the same rows, so the runs are shuffled once.
    found = (judged.withColumn("speaks", speaks)
             .withColumn("number", F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("speaks"), "order_id", "place")) - 1)
             .withColumn("strings", F.count(F.when(F.col("speaks"), 1)).over(Window.partitionBy("anchor")))
             .withColumn("part", F.when(F.col("strings") > INDEX_STRINGS, 1 + F.floor(F.col("number") / INDEX_STRINGS)).otherwise(0).cast("long"))
             .groupBy("order_id").agg(F.collect_list(F.struct("n", "speaks", "anchor", "part", "place")).alias("runs")))
    whole = found.select("order_id", F.filter("runs", lambda r: r["n"] > 1)["place"].alias("places"))
    open_runs = found.select("order_id", F.filter("runs", lambda r: r["speaks"]).alias("open")).where(F.size("open") > 0)
    strings = (texts.join(open_runs, "order_id").select("order_id", "text_key", "text", "open")
               .mapInArrow(_string_rows(size), "anchor long, part long, order_id long, place long, string binary"))
    indexed = (strings.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
               .mapInArrow(_repeated_in_index(size), "order_id long, place long"))
    across = (strings.where("part > 0").mapInArrow(_window_rows(size), "window long, order_id long, place long")
              .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("window"))).where("n > 1").select("order_id", "place"))
    within = indexed.unionByName(across).groupBy("order_id").agg(F.collect_list("place").alias("places"))
    return whole.unionByName(within)


def drop_repeated_strings(documents: DataFrame, size: int = WINDOW_BYTES) -> DataFrame:
    """Per document, what is left once every byte of a repeated long string is removed.

    A byte goes if a string of ``size`` bytes that covers it also starts anywhere else in the
    table, the same document included. Returns doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept_sha256 of the remaining UTF-8 bytes.

    A null text is an empty one; every row, repeated rows and rows without doc_id included, is a
    document of its own. Texts shorter than ``size`` are kept whole. An empty table gives an
    empty result.
    """
    if not 16 <= size <= 500:
        raise ValueError("size must lie between 16 and 500 bytes")
    texts = first_copies(documents)
    repeats = repeated_strings(texts, size).groupBy("order_id").agg(F.flatten(F.collect_list("places")).alias("repeats"))
    judged = saved(texts.join(repeats, "order_id", "left").select("text_key", "copies", "text", "repeats")
                   .mapInArrow(_kept_rows(size), "text_key string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"),
                   "kept-bytes")
    return (keyed_documents(documents).select("doc_id", "text_key").join(judged, "text_key")
            .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"))


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes kept of every document after removing strings of 200 bytes that occur more than once."""
    return drop_repeated_strings(read_table(spark, data_dir, "documents"))
