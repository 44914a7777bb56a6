"""Scoring texts by an additive model that can be read: one lookup table per measure, and some per pair.

Training goes round the measures again and again. Each time it fits one shallow tree to what the
model still gets wrong, looking at one measure only, and adds the tree to that measure's table.
The pairs of measures that explain most of the rest then get tables of their own in the same way.
A score is a sum of table entries.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.storage import saved
from reviewscope.llm.text_measures import MEASURES, text_measures
from reviewscope.sources.tables import read_table

# The model is fitted to at most so many labelled texts, chosen evenly by a fingerprint of their id.
MAX_LABELLED = 100_000
BINS, PAIR_BINS = 64, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 150, 50, 6
RATE = 0.1
# Added to the weight of every leaf, so that few texts can't move the score far.
SHRINK = 5.0


@dataclass
class AdditiveModel:
    """``edges`` part each measure into bins; ``tables`` hold one value per bin, ``pair_tables`` one
    per pair of coarse bins."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for rows of measures."""
        total = np.full(len(x), self.base)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[_bins(x[:, i], edges)]
        for (i, j), table in self.pair_tables.items():
            total += table[_bins(x[:, i], self.coarse[i]), _bins(x[:, j], self.coarse[j])]
        return _probability(total)


def _bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.searchsorted(edges, values, side="right")


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _probability(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(error: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return error**2 / (weight + SHRINK)


def _tree(error: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree of ``depth`` cuts in a row over the bins of one measure, as its value in every bin."""
    if depth and len(error) > 1:
        e, w = np.cumsum(error)[:-1], np.cumsum(weight)[:-1]
        gain = _gain(e, w) + _gain(error.sum() - e, weight.sum() - w)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > _gain(error.sum(), weight.sum()) + 1e-12:
            return np.concatenate([_tree(error[:cut], weight[:cut], depth - 1), _tree(error[cut:], weight[cut:], depth - 1)])
    return np.full(len(error), error.sum() / (weight.sum() + SHRINK))


def _quadrants(error: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut across both measures of a pair: its gain, and its value in every pair of bins."""
    best, value = 0.0, np.zeros(error.shape)
    corner_e, corner_w = error.cumsum(axis=0).cumsum(axis=1), weight.cumsum(axis=0).cumsum(axis=1)
    for i, j in itertools.product(range(error.shape[0] - 1), range(error.shape[1] - 1)):
        def four(c: np.ndarray) -> np.ndarray:
            a, b, d = c[i, j], c[i, -1], c[-1, j]
            return np.array([[a, b - a], [d - a, c[-1, -1] - b - d + a]])

        e, w = four(corner_e), four(corner_w)
        gain = _gain(e, w).sum() - _gain(error.sum(), weight.sum())
        if gain > best:
            best = gain
            value = np.repeat(np.repeat(e / (w + SHRINK), [i + 1, error.shape[0] - i - 1], axis=0), [j + 1, error.shape[1] - j - 1], axis=1)
    return best, value


def fit_additive_model(x: np.ndarray, label: np.ndarray) -> AdditiveModel:
    """Fit to rows of measures with labels 0 and 1. Without rows every score is one half; with one
    label only, scores are its smoothed share."""
    share = (label.sum() + 1) / (len(label) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if not len(x) or label.min() == label.max():
        return model
    columns = range(x.shape[1])
    model.edges = [_edges(x[:, i], BINS) for i in columns]
    model.coarse = [_edges(x[:, i], PAIR_BINS) for i in columns]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    binned = [_bins(x[:, i], e) for i, e in enumerate(model.edges)]
    total = np.full(len(x), model.base)
    for _ in range(ROUNDS):
        for i in columns:
            p, size = _probability(total), len(model.tables[i])
            step = RATE * _tree(np.bincount(binned[i], label - p, size), np.bincount(binned[i], p * (1 - p), size))
            model.tables[i] += step
            total += step[binned[i]]

    rough = [_bins(x[:, i], e) for i, e in enumerate(model.coarse)]

    def cells(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = len(model.coarse[i]) + 1, len(model.coarse[j]) + 1
        at, p = rough[i] * shape[1] + rough[j], _probability(total)
        size = shape[0] * shape[1]
        return at, np.bincount(at, label - p, size).reshape(shape), np.bincount(at, p * (1 - p), size).reshape(shape)

    gains = {pair: _quadrants(*cells(*pair)[1:])[0] for pair in itertools.combinations(columns, 2)}
    for pair in sorted(gains, key=lambda k: (-gains[k], k))[:PAIRS]:
        model.pair_tables[pair] = np.zeros([len(model.coarse[i]) + 1 for i in pair])
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pair_tables.items():
            at, error, weight = cells(*pair)
            step = RATE * _quadrants(error, weight)[1]
            table += step
            total += step.ravel()[at]
    return model


def train(measured: DataFrame, labels: DataFrame, label: str = "quality") -> AdditiveModel:
    """Fit to the rows of ``measured`` (doc_id, measures) that ``labels`` (doc_id and the label column) marks 0 or 1.

    Up to ``MAX_LABELLED`` rows are used. Labels that are null or neither 0 nor 1 teach nothing;
    each of several labels of a document counts.
    """
    known = labels.select("doc_id", F.col(label).cast("double").alias("__label")).where("__label in (0, 1)")
    rows = (measured.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "__label").limit(MAX_LABELLED)
            .select("measures", "__label").toArrow())
    x = rows.column("measures").combine_chunks().flatten().to_numpy(zero_copy_only=False) if rows.num_rows else np.zeros(0)
    return fit_additive_model(x.reshape(rows.num_rows, len(MEASURES)), rows.column("__label").to_numpy())


def with_score(measured: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score) of the rows of ``measured``: how likely label 1 is."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], names=["doc_id", "score"])

    return measured.select("doc_id", "measures").mapInArrow(rows, "doc_id long, score double")


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, for measuring how good the scores are; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document, judged by the form of its text alone.

    The model never sees the labels of held-out documents. Null and empty texts get a score too;
    repeated rows get equal scores, an empty table none.
    """
    measured = saved(text_measures(documents), "text-measures")
    model = train(measured.where(~is_held_out(F.col("doc_id"))), labels)
    return with_score(measured, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones."""
    return score_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "labels"))
