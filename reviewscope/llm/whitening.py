"""Whitening embeddings: uncorrelated components of equal variance, from an exact covariance.

Vectors are put on an integer grid, so their sums and products add up exactly in any order, on
any number of executors. The principal components come from the exact characteristic polynomial
of the integer scatter matrix (:mod:`reviewscope.llm.polynomial`), one prime per row of a Spark job.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.polynomial import combine, eigenvectors, largest_roots, polynomial_modulo, primes_for
from reviewscope.llm.storage import saved
from reviewscope.sources.tables import read_table

GRID = 1024
# Entries up to this size keep every sum within 38 digits for up to 10**13 vectors.
MAX_ENTRY = float(2**30)
COMPONENTS = 8

_LIMB = 17


@dataclass(frozen=True)
class Whitening:
    """``components`` are unit rows by falling variance; ``roots`` their eigenvalues times n squared."""

    n: int
    sums: list[int]
    trace: int
    roots: list[float]
    components: np.ndarray


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is whole: no null, NaN, infinite or huge (over 2**30) entry.

    Vectors must be equally long to be compared. Where lengths differ, the commonest counts (the
    longest of equally common ones) and other rows are left out.
    """
    whole = F.forall(column, lambda c: F.coalesce(F.abs(c) < MAX_ENTRY, F.lit(False)))
    rows = vectors.where(F.col(column).isNotNull() & whole & (F.size(column) > 0))
    lengths = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(column) == (lengths["length"] if lengths else 0))


def _grid(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(GRID * values).astype(np.int64).reshape(len(vectors), -1)


def exact_products(x: np.ndarray) -> np.ndarray:
    """x transposed times x, in exact integers.

    Entries are split into limbs so short that floating-point products of up to 2**18 rows lose nothing.
    """
    limbs, half = [], 1 << _LIMB - 1
    while x.any():
        low = (x + half & (1 << _LIMB) - 1) - half
        limbs.append(low.astype(float))
        x = x - low >> _LIMB
    total = 0
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            total = total + ((a.T @ b).astype(np.int64).astype(object) << _LIMB * (i + j))
    return total


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entry sums (row -1) and products of one partition, with its number of vectors in row -2."""
    n, sums, products = 0, 0, 0
    for batch in batches:
        if batch.num_rows:
            for at in range(0, batch.num_rows, 1 << 18):
                x = _grid(batch.column(0).slice(at, 1 << 18))
                n, sums, products = n + len(x), sums + x.sum(axis=0).astype(object), products + exact_products(x)
    if n:
        size = len(sums)
        products = np.zeros((size, size), dtype=object) + products
        cells = [(-2, 0, n)] + [(-1, i, s) for i, s in enumerate(sums)] + [
            (i, j, products[i, j]) for i in range(size) for j in range(i, size)]
        row, col, value = zip(*cells)
        yield pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), pa.array(col, pa.int32()),
                                          pa.array([Decimal(int(v)) for v in value], pa.decimal128(38, 0))], names=["i", "j", "value"])


def _polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    primes = primes_for(matrix)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ps = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(ps, pa.int64()), pa.array([polynomial_modulo(matrix, p) for p in ps], pa.list_(pa.int64()))],
                                             names=["prime", "residues"])

    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    spread = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    found = spread.mapInArrow(rows, "prime long, residues array<bigint>").collect()
    return combine({r["prime"]: r["residues"] for r in found})


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn up to ``components`` components from all rows of ``usable_vectors``; None without any.

    Directions in which the vectors do not differ have no whitened form and are left out, so few
    or equal vectors give fewer components. Only sums and products (half the square of the
    vectors' length) reach the driver.
    """
    cells = (vectors.select(F.col(column).cast("array<double>")).mapInArrow(_sums, "i int, j int, value decimal(38,0)")
             .groupBy("i", "j").agg(F.sum("value").cast("decimal(38,0)").alias("value")).collect())
    known = {(r["i"], r["j"]): int(r["value"]) for r in cells}
    if not known:
        return None
    n, size = known[-2, 0], max(j for _, j in known) + 1
    sums = [known[-1, i] for i in range(size)]
    # Covariance times n squared; equal shifts of all vectors leave it as it is.
    scatter = [[n * known[min(i, j), max(i, j)] - sums[i] * sums[j] for j in range(size)] for i in range(size)]
    roots, shift = largest_roots(_polynomial(vectors.sparkSession, scatter), components)
    return Whitening(n, sums, sum(scatter[i][i] for i in range(size)), [r / (1 << shift) for r in roots],
                     eigenvectors(scatter, roots, shift))


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(key, deviation, whitened) of every row: the squared distance from the mean times n squared,
    exact, and the components, each with mean 0 and variance 1 over the fitted vectors."""
    project = model.components.T / np.sqrt(np.array(model.roots))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _grid(batch.column(1))
            # Squares that may pass 64 bits are summed as Python integers.
            reach = model.n * int(abs(x).max()) + max(map(abs, model.sums))
            exact = np.int64 if x.shape[1] * reach * reach < 2**63 else object
            z = x.astype(exact) * model.n - np.array(model.sums, dtype=exact)
            deviation = [Decimal(int(d)) for d in (z * z).sum(axis=1)]
            whitened = z.astype(float) @ project
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, pa.decimal128(38, 0)), pa.array(list(whitened), pa.list_(pa.float64()))],
                names=["key", "deviation", "whitened"])

    kind = vectors.schema[key].dataType.simpleString()
    return (vectors.select(F.col(key), F.col(column).cast("array<double>"))
            .mapInArrow(rows, f"key {kind}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("key", key))


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the column ``whitened`` is from the identity: its largest absolute difference."""
    if not components:
        return 0.0
    w = [F.col("whitened")[i] for i in range(components)]
    means = whitened.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(w)]).first()
    centred = [c - F.lit(m) for c, m in zip(w, means)]
    cells = [(i, j) for i in range(components) for j in range(i, components)]
    covariance = whitened.agg(*[F.avg(centred[i] * centred[j]).alias(f"c{i}_{j}") for i, j in cells]).first()
    return max(math.fabs(c - (i == j)) for (i, j), c in zip(cells, covariance))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to eight whitened components of every usable embedding, one row each, with their share of the variance."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    rows = saved(whiten(vectors, model), "whitened")
    explained = F.array(*[F.lit(r / model.trace) for r in model.roots]).cast("array<double>")
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                    F.get(explained, F.col("at")).alias("explained"),
                    F.lit(identity_error(rows, len(model.roots))).alias("identity_error")))
