"""Removing passages that an earlier document already holds, by compacting a word-window graph.

Every window of ``size`` consecutive words is an edge of a De Bruijn graph over the corpus. Most
edges lie on paths that never branch: wherever their first edge occurs, the others follow. Such a
path is one row (its anchor, its fingerprint, where it starts), so repeated passages are found by
comparing paths. Only where occurrences with a common anchor differ does the graph branch;
there, and only there, single edges are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.llm.copies import first_copies, keyed_documents
from reviewscope.llm.fingerprints import Words, anchored_runs, as_long, mix, prefix_sums, span_hash, text_chunks
from reviewscope.llm.storage import saved
from reviewscope.sources.tables import read_table

WINDOW_WORDS = 13
# Words of the shorter strings among which each window finds its anchor: long enough that two
# unrelated texts seldom share one, short enough that an anchor serves several windows.
ANCHOR_WORDS = 4

# ``place`` packs a path's position: first word (31 bits), windows (4 bits) and 28 bits of the
# text's fingerprint, which tell apart different texts that share an order_id.
_TAG = (1 << 28) - 1
_MOST_WINDOWS = 15


def _tags(keys: pa.Array) -> np.ndarray:
    return np.fromiter((int(k[:7], 16) for k in keys.to_pylist()), dtype=np.int64, count=len(keys))


def _place(start: np.ndarray, length: np.ndarray, tag: np.ndarray) -> np.ndarray:
    return (start << 32) | (length << 28) | tag


def _paths(words: Words, size: int) -> tuple[np.ndarray, ...]:
    anchor_words = min(ANCHOR_WORDS, size)
    anchors, _ = words.windows(anchor_words)
    _, valid = words.windows(size)
    start, length, anchor = anchored_runs(anchors, size - anchor_words + 1, valid)
    if size - anchor_words < _MOST_WINDOWS:
        return start, length, anchor
    # Longer runs become several paths. They share an anchor, so where they differ single edges are compared.
    parts = -(-length // _MOST_WINDOWS)
    skipped = _MOST_WINDOWS * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    return np.repeat(start, parts) + skipped, np.minimum(np.repeat(length, parts) - skipped, _MOST_WINDOWS), np.repeat(anchor, parts)


def _path_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column("order_id").to_numpy(zero_copy_only=False), _tags(batch.column("text_key"))
            for row, texts in text_chunks(batch.column("text")):
                words = Words(texts)
                start, length, anchor = _paths(words, size)
                doc = np.searchsorted(words.first, start, side="right") - 1
                path = span_hash(prefix_sums(words.hashes), start, start + length + size - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(as_long(anchor)), pa.array(as_long(path)), pa.array(ids[row + doc]),
                     pa.array(_place(start - words.first[doc], length, tags[row + doc]))],
                    names=["anchor", "path", "order_id", "place"])
    return rows


def _edge_rows(size: int):
    """The single windows of the paths listed in ``open``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column("order_id").to_numpy(zero_copy_only=False), _tags(batch.column("text_key"))
            listed = batch.column("open")
            for row, texts in text_chunks(batch.column("text")):
                words = Words(texts)
                edges, _ = words.windows(size)
                part = listed.slice(row, len(texts))
                place = part.flatten().to_numpy(zero_copy_only=False)
                doc = np.repeat(np.arange(len(texts)), part.value_lengths().to_numpy(zero_copy_only=False))
                own = (place & _TAG) == tags[row + doc]
                place, doc = place[own], doc[own]
                length = (place >> 28) & 15
                within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                doc, start = np.repeat(doc, length), np.repeat(place >> 32, length) + within
                edge = edges[words.first[doc] + start]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(as_long(edge)), pa.array(as_long(mix(edge ^ words.hashes[words.first[doc] + start]))),
                     pa.array(ids[row + doc]), pa.array(_place(start, np.ones_like(start), tags[row + doc]))],
                    names=["edge", "check", "order_id", "place"])
    return rows


def _kept_rows(size: int):
    """Each text's words and how many of them the windows listed in ``repeats`` cover."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tags = _tags(batch.column("text_key"))
            counts, removed, digests = [], [], []
            for tag, text, places in zip(tags, batch.column("text").cast(pa.large_binary()), batch.column("repeats")):
                words = text.as_py().translate(_TO_SPACE).split(b" ")
                words = [w for w in words if w] if b"" in words else words
                gone = 0
                if places.is_valid and len(places):
                    place = places.values.to_numpy(zero_copy_only=False)
                    place = place[(place & _TAG) == tag]
                    cover = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(cover, place >> 32, 1)
                    np.add.at(cover, (place >> 32) + ((place >> 28) & 15) + size - 1, -1)
                    keep = np.cumsum(cover[:-1]) == 0
                    gone = int(len(words) - keep.sum())
                    kept = [w for w, k in zip(words, keep) if k]
                else:
                    kept = words
                counts.append(len(words))
                removed.append(gone)
                digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), batch.column("order_id"), pa.array(counts, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                names=["text_key", "first_id", "n_words", "n_removed", "kept_sha256"])
    return rows


_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_EMPTY_SHA = hashlib.sha256(b"").hexdigest()


def repeated_windows(texts: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(order_id, place) of every path or window whose words also start in an earlier text.

    ``texts`` is the result of ``first_copies``.
    """
    schema = "anchor long, path long, order_id long, place long"
    paths = texts.select("order_id", "text_key", "text").mapInArrow(_path_rows(size), schema)
    group = Window.partitionBy("anchor").orderBy("path").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Both kinds of places leave in one list per text: plans that use either need the same windows
    # over the same rows, so the paths are shuffled once.
    judged = (paths.withColumn("branches", F.min("path").over(group) != F.max("path").over(group))
              .withColumn("first_id", F.min("order_id").over(Window.partitionBy("anchor", "path")))
              .where(F.col("branches") | (F.col("first_id") < F.col("order_id")))
              .groupBy("order_id").agg(F.collect_list(F.struct((F.col("first_id") < F.col("order_id")).alias("repeated"), "place")).alias("found")))
    # Of each branching path its first text speaks for all.
    open_paths = judged.select("order_id", F.filter("found", lambda x: ~x["repeated"])["place"].alias("open")).where(F.size("open") > 0)
    edges = (texts.join(open_paths, "order_id").select("order_id", "text_key", "text", "open")
             .mapInArrow(_edge_rows(size), "edge long, check long, order_id long, place long"))
    first = F.min("order_id").over(Window.partitionBy("edge", "check"))
    repeated_edges = (edges.withColumn("first_id", first).where(F.col("first_id") < F.col("order_id"))
                      .groupBy("order_id").agg(F.collect_list("place").alias("places")))
    repeated_paths = judged.select("order_id", F.filter("found", lambda x: x["repeated"])["place"].alias("places"))
    return repeated_paths.unionByName(repeated_edges)


def drop_repeated_passages(documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per document, the words left once every passage an earlier document holds is removed.

    A word goes if it lies in a window of ``size`` words whose word sequence also starts in a
    document with a smaller doc_id. Returns doc_id, n_words, n_removed and kept_sha256, the
    SHA-256 of the kept words joined by single spaces.

    A null text is an empty one. Documents without doc_id count as the last ones; copies of a
    row with the same doc_id get the same result and never remove each other. Texts shorter
    than a window are kept whole. An empty table gives an empty result.
    """
    texts = first_copies(documents)
    repeats = repeated_windows(texts, size).groupBy("order_id").agg(F.flatten(F.collect_list("places")).alias("repeats"))
    judged = saved(texts.join(repeats, "order_id", "left").select("order_id", "text_key", "text", "repeats")
                   .mapInArrow(_kept_rows(size), "text_key string, first_id long, n_words long, n_removed long, kept_sha256 string"),
                   "kept-words")
    rows = keyed_documents(documents).select("doc_id", "order_id", "text_key")
    # A later copy of a whole text holds nothing new, unless it is shorter than a window.
    copy = (F.col("order_id") > F.col("first_id")) & (F.col("n_words") >= size)
    return rows.join(judged, "text_key").select(
        "doc_id", "n_words", F.when(copy, F.col("n_words")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(copy, F.lit(_EMPTY_SHA)).otherwise(F.col("kept_sha256")).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words kept of every document after removing passages of 13 words that earlier documents hold."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents"))
