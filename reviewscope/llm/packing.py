"""Packing tokenised documents into training sequences of bounded size.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared piece
lengths). Pieces are placed longest first, each into the open sequence that fits it best: the one
whose remaining capacities, weighted, either point most in the direction of the piece's needs
(``dot``) or would be left smallest (``norm``).

What fits where depends on lengths alone, and there are at most as many lengths as a sequence has
tokens. So the placement is worked out once for the counts per length, with all sequences that
are alike handled as one group; the pieces then take their places by their rank in a global sort.
Neither step grows with the corpus, except that sort.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.storage import saved
from reviewscope.llm.tokens import encoder, vocabulary_path
from reviewscope.operators.ordering import with_position
from reviewscope.sources.tables import read_table

END_ID = 1


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds at most; by default only tokens are scarce."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    choose_by: str = "norm"


@dataclass(frozen=True)
class Places:
    """Runs of places: pieces from ``rank`` on go to sequences from ``sequence`` on, at ``offset``."""

    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def place_lengths(counts: dict[int, int], capacity: Capacity) -> Places:
    """Places for counts[length] pieces of every length, ranked from the longest on."""
    scale = np.array(capacity.weights) / np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=float)
    full = (capacity.tokens, capacity.documents, capacity.attention)
    groups: dict[tuple[int, int, int], list[list[int]]] = {}  # what is left -> [first sequence, how many]
    left = np.zeros((0, 3), dtype=np.int64)
    rank, sequences, out = 0, 0, []
    for length in sorted(counts, reverse=True):
        need, remaining = np.array([length, 1, length * length]), counts[length]
        while remaining:
            fits = np.flatnonzero((left >= need).all(axis=1))
            if len(fits):
                open_ = left[fits]
                score = -((open_ * scale) @ (need * scale)) if capacity.choose_by == "dot" else (((open_ - need) * scale) ** 2).sum(axis=1)
                key = tuple(open_[np.argmin(score)].tolist())
            else:
                key = full
            each = min(remaining, *(k // n for k, n in zip(key, need.tolist()) if n))
            if not each:
                raise ValueError(f"a piece of {length} tokens exceeds an empty sequence")
            if not len(fits):
                runs = [[sequences, remaining // each]]
                sequences += remaining // each
            else:
                runs = groups[key]
                # By ``norm`` a sequence that took a piece fits the next one better still, so it is
                # filled first; by ``dot`` those that took none come first.
                if capacity.choose_by == "dot":
                    each = 1
            rest = tuple((np.array(key) - each * need).tolist())
            if rest not in groups:
                groups[rest] = []
                left = np.vstack([left, rest])
            while runs and remaining >= each:
                first, many = runs.pop()
                taken = min(many, remaining // each)
                if taken < many:
                    runs.append([first + taken, many - taken])
                for k in range(each):
                    out.append((rank, first, capacity.tokens - key[0] + k * length))
                    rank += taken
                groups[rest].append([first, taken])
                remaining -= taken * each
            if len(fits) and not runs:
                del groups[key]
                left = left[(left != key).any(axis=1)]
    return Places(*(np.array(c, dtype=np.int64) for c in (zip(*out) if out else ([], [], []))))


def _piece_rows(path: str, max_tokens: int, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in batches:
            row, piece, length, crc = [], [], [], []
            for i, text in enumerate(batch.column("text")):
                ids = encode(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at:at + 4 * max_tokens]
                    row.append(i)
                    piece.append(k)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            piece = np.array(piece, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id").take(pa.array(row, pa.int64())), pa.array(piece), pa.array(piece.astype(np.int64) * max_tokens),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())], names=["row_id", "piece", "start", "length", "ids_crc32"])
    return rows


def tokenized_pieces(documents: DataFrame, path: str, max_tokens: int, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): texts as ids plus ``end_id``, cut only where longer than ``max_tokens``."""
    rows = documents.select(F.col("doc_id").cast("long").alias("row_id"), "text")
    return (rows.mapInArrow(_piece_rows(path, max_tokens, end_id), "row_id long, piece int, start long, length long, ids_crc32 long")
            .withColumnRenamed("row_id", "doc_id"))


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length and further columns)."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity.tokens rows
    places = pieces.sparkSession.sparkContext.broadcast(place_lengths(counts, capacity))
    order = [F.desc("length"), *[F.col(c) for c in pieces.columns if c != "length"]]
    ranked, columns = with_position(pieces, order, "__rank"), pieces.columns

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = places.value
        for batch in batches:
            rank = batch.column("__rank").to_numpy(zero_copy_only=False) - 1
            at = np.searchsorted(known.rank, rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(known.sequence[at] + rank - known.rank[at]), pa.array(known.offset[at])],
                names=[*columns, "sequence_id", "offset"])

    schema = pieces.schema.simpleString()[7:-1]
    return ranked.mapInArrow(rows, f"{schema},sequence_id:bigint,offset:bigint")


def pack_documents(documents: DataFrame, path: str | None = None, capacity: Capacity = Capacity()) -> DataFrame:
    """Tokenise all documents and pack them into as few sequences as best-fit placement finds.

    Returns, per piece, doc_id, piece, start, length, ids_crc32, sequence_id and offset. A null or
    empty text is a piece of its end id alone. Repeated rows and rows without doc_id are packed
    like any other. An empty table gives no pieces.
    """
    pieces = saved(tokenized_pieces(documents, path or vocabulary_path(), capacity.tokens), "token-pieces")
    return pack(pieces, capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
