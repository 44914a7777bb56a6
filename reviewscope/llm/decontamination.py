"""Finding benchmark items in training documents, edited and paraphrased copies included.

Every three-word sequence of the items serves as a seed. A document that holds one, either whole or
with one word added before its last, is aligned with the seed's item by the Smith-Waterman method:
words that agree count 1, words replaced, added or left out count -1. No copy that scores enough is
without such a seed: edits after every one or two words cost more than half of the item, unless
nearly all of them add a single word.

Items are the stated query set: they are handed to all tasks in blocks of bounded size, and every
document meets every block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.fingerprints import Words, mix, text_chunks
from reviewscope.llm.storage import saved
from reviewscope.sources.tables import read_table

MIN_SHARE = 0.5
MIN_SCORE = 6
BLOCK_CHARS = 4_000_000

_TABLE_BITS = 22
# Places of seeds times items that have them, looked at together.
_PLACES = 1_000_000
_STEPS = [np.uint64(pow(0x9E3779B97F4A7C15, k, 2**64)) for k in (1, 2)]


@dataclass(frozen=True)
class Items:
    """One block of items: words of all in a row, where each begins, and its sequences."""

    ids: list
    words: np.ndarray
    begins: np.ndarray
    sequences: np.ndarray
    item: np.ndarray
    at: np.ndarray


def _sequences(words: Words, third: int) -> np.ndarray:
    """Hash of each word, the one after it and the one ``third`` words on, across texts too."""
    n = max(len(words.hashes) - third, 0)
    return mix(words.hashes[:n] + words.hashes[1:n + 1] * _STEPS[0] + words.hashes[third:third + n] * _STEPS[1])


def _text_of(words: Words, place: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.first, place, side="right") - 1


def read_items(rows: list[tuple]) -> Items:
    words = Words([(text or "").encode() for _, text in rows], lower=True)
    sequences = _sequences(words, 2)
    where = np.arange(len(sequences))
    where = where[where + 2 < words.first[_text_of(words, where) + 1]]
    item = _text_of(words, where)
    return Items([i for i, _ in rows], words.hashes, words.first, sequences[where], item, where - words.first[item])


class _Lookup:
    """Finds which of many hashes belong to a set; a bit table turns most away at once."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        self.table = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.table[self.values & np.uint64((1 << _TABLE_BITS) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that are in the set, and their index in ``values``."""
        maybe = np.flatnonzero(self.table[hashes & np.uint64((1 << _TABLE_BITS) - 1)])
        at = np.minimum(np.searchsorted(self.values, hashes[maybe]), max(len(self.values) - 1, 0))
        hit = self.values[at] == hashes[maybe] if len(self.values) else np.zeros(0, dtype=bool)
        return maybe[hit], at[hit]


def _seeds(words: Words, lookup: _Lookup) -> tuple[np.ndarray, np.ndarray]:
    """Words at which a sequence of the set begins, and its index in the set."""
    places, sequences = [], []
    for third in (2, 3):
        place, found = lookup.find(_sequences(words, third))
        inside = place + third < words.first[_text_of(words, place) + 1]
        places.append(place[inside])
        sequences.append(found[inside])
    return np.concatenate(places), np.concatenate(sequences)


def align(item: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of ``item`` with each row of ``regions``, and where it ends."""
    column = np.arange(regions.shape[1] + 1)
    above = np.zeros((len(regions), regions.shape[1] + 1), dtype=np.int32)
    best, end = np.zeros(len(regions), dtype=np.int32), np.zeros(len(regions), dtype=np.int64)
    for word in item:
        here = np.maximum(above - 1, 0)
        np.maximum(here[:, 1:], above[:, :-1] + np.where(regions == word, 1, -1), out=here[:, 1:])
        above = np.maximum.accumulate(here + column, axis=1) - column  # words added in the document
        top = above.max(axis=1)
        better = top > best
        end[better], best[better] = above[better].argmax(axis=1), top[better]
    return best, end


def _needed(length: int) -> int:
    return max(math.ceil(MIN_SHARE * length), min(MIN_SCORE, length))


def _matches(shared):
    """Row function: every (document, item) whose best alignment scores enough."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        order = np.argsort(block.sequences, kind="stable")
        lookup = _Lookup(block.sequences)
        first = np.searchsorted(block.sequences[order], lookup.values)
        many = np.diff(np.append(first, len(order)))
        for batch in batches:
            for row, texts in text_chunks(batch.column("text")):
                words = Words(texts, lower=True)
                all_places, all_found = _seeds(words, lookup)
                best: dict[tuple[int, int], tuple[int, int, int]] = {}
                parts = np.flatnonzero(np.diff(np.cumsum(many[all_found]) // _PLACES)) + 1
                for place, found in zip(np.split(all_places, parts), np.split(all_found, parts)):
                    # One row per document place and item that has its seed.
                    index = np.arange(many[found].sum()) - np.repeat(np.cumsum(many[found]) - many[found], many[found])
                    seed, place = order[np.repeat(first[found], many[found]) + index], np.repeat(place, many[found])
                    item, doc = block.item[seed], _text_of(words, place)
                    lengths = block.begins[item + 1] - block.begins[item]
                    start = np.maximum(place - block.at[seed] - lengths // 2, words.first[doc])
                    if len(item):
                        _align_places(block, words, np.unique(np.stack([item, doc, start], axis=1), axis=0), best)
                yield _copies(block, batch.column("doc_id").slice(row, len(texts)), words, best)
    return rows


def _align_places(block: Items, words: Words, places: np.ndarray, best: dict[tuple[int, int], tuple[int, int, int]]) -> None:
    """Keep in ``best`` the highest score of each (document, item) of ``places``, and where it stands."""
    edges = np.flatnonzero(np.diff(places[:, 0], prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:]):
        number = int(places[a, 0])
        item = block.words[block.begins[number]:block.begins[number + 1]]
        width, needed = 2 * len(item) + 2, _needed(len(item))
        for at in range(a, b, 2000):
            doc, start = places[at:min(at + 2000, b), 1], places[at:min(at + 2000, b), 2]
            index = start[:, None] + np.arange(width)
            inside = index < words.first[doc + 1][:, None]
            regions = np.where(inside, words.hashes[np.minimum(index, len(words.hashes) - 1)], np.uint64(0))
            # Words of the region that the item has at all bound the score from above.
            likely = np.isin(regions, item).sum(axis=1) >= needed
            doc, start, regions = doc[likely], start[likely], regions[likely]
            if not len(doc):
                continue
            score, end = align(item, regions)
            for i in np.flatnonzero(score >= needed).tolist():
                key, value = (int(doc[i]), number), (int(score[i]), -int(start[i]), int(end[i]))
                best[key] = max(best.get(key, (0, 0, 0)), value)


def _copies(block: Items, doc_ids: pa.Array, words: Words, best: dict[tuple[int, int], tuple[int, int, int]]) -> pa.RecordBatch:
    out = []
    for (doc, number), (score, start, end) in sorted(best.items()):
        item = block.words[block.begins[number]:block.begins[number + 1]]
        region = words.hashes[-start:-start + end]
        _, back = align(item[::-1], region[::-1][None, :])
        base = int(words.first[doc])
        out.append((doc, block.ids[number], len(item), score, -start + end - int(back[0]) - base, -start + end - base))
    columns = list(zip(*out)) or [[]] * 6
    return pa.RecordBatch.from_arrays([doc_ids.take(pa.array(columns[0], pa.int64())), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                      names=["doc_id", "item_id", "item_words", "score", "start_word", "end_word"])


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold which benchmark items: doc_id, item_id, item_words, score, start_word, end_word.

    An item counts as held if its best local alignment scores at least half its words and at least
    6 (items of 3 to 5 words: all of them). The words from start_word up to end_word of the
    document are the copy. A document holding an item several times is reported once for it.

    Items with fewer than three words, null and empty texts match nothing. Repeated items are
    reported once per item_id; repeated documents once per row. Without items or documents the
    result is empty.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, found = 1 + chars // BLOCK_CHARS, []
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for number in range(blocks):
        block = read_items([tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).collect()])
        shared = documents.sparkSession.sparkContext.broadcast(block)
        found.append(rows.mapInArrow(_matches(shared), "doc_id long, item_id long, item_words long, score long, start_word long, end_word long"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns.

    A document without doc_id is judged by its text like any other.
    """
    # Judged by text, so that rows without an id or with a repeated one keep their own verdict.
    key = F.xxhash64(F.lit(7), "text").bitwiseXOR(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)))
    found = find_benchmark_items(documents.select(key.alias("doc_id"), "text"), benchmark)
    held = saved(found.select(F.col("doc_id").alias("__key")).distinct(), "contaminated")
    return documents.withColumn("__key", key).join(held, "__key", "left_anti").select(*documents.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, verbatim or edited, and where."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
