"""Whitening of embedding vectors by the exact principal components of their integer grid.

Entries are rounded down to a grid, so that the scatter matrix of all vectors is
a matrix of integers and is summed without error, in any order. Spark sums it
over all rows; after that the work depends on the dimension alone. The scatter's
characteristic polynomial is computed exactly, one prime to a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.characteristic import eigenvectors, enough_primes, join_remainders, largest_roots, polynomial_modulo

GRID = 1024
LARGEST = 1 << 40
ROWS_AT_ONCE = 4096


@dataclass(frozen=True)
class Whitening:
    """What a set of ``n`` grid vectors says about whitening them; components by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    largest: int


def grid(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors`` with ``column`` as integers ``floor(1024 * entry)``.

    Rows whose vector is null or holds a null, NaN or infinite entry go. Of
    several lengths only the most common stays, the longer one on a tie. An entry
    beyond 2^40 is an error.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < math.inf)
    good = vectors.where(F.col(column).isNotNull() & F.forall(column, finite))
    length = F.size(column)
    lengths = good.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    entry = lambda c: F.when(F.abs(c) < LARGEST, F.floor(c.cast("double") * GRID)).otherwise(
        F.raise_error(F.lit("a vector entry is beyond 2^40")).cast("bigint")
    )
    return good.where(length == (lengths["length"] if lengths else 0)).withColumn(column, F.transform(column, entry))


def _products(rows: np.ndarray) -> np.ndarray:
    """Sums of products of all pairs of columns, as Python integers."""
    most = int(np.abs(rows).max(initial=1))
    if most * most * len(rows) < 1 << 53:
        x = rows.astype(float)  # every sum is a whole number that a double holds exactly
        return (x.T @ x).astype(np.int64).astype(object)
    x = rows.astype(object)
    return x.T @ x


def scatter(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray, int]:
    """Count, sums, ``n^2`` times the covariance, and the largest absolute entry of integer vectors; all exact.

    Each task adds up its rows, and Spark adds the tasks' cells. What reaches the
    driver is one number for each pair of dimensions.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, most = 0, 0
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.column(0).slice(at, ROWS_AT_ONCE)
                rows = part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
                most = max(most, int(np.abs(rows).max(initial=0)))
                # A column of ones gives the plain sums and the count.
                total = total + _products(np.column_stack((rows, np.ones(len(rows), np.int64))))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            cells = [str(c) for c in total[i, j]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(cells), pa.array([most] * len(i), pa.int64())],
                names=["i", "j", "cell", "most"],
            )

    cells = vectors.select(column).mapInArrow(sums, "i int, j int, cell string, most bigint")
    cells = cells.groupBy("i", "j").agg(F.sum(F.col("cell").cast("decimal(38,0)")).alias("cell"), F.max("most").alias("most")).collect()
    size = 1 + max((c["i"] for c in cells), default=0)
    total = np.zeros((size, size), object)
    for c in cells:
        total[c["i"], c["j"]] = total[c["j"], c["i"]] = int(c["cell"])
    n, s = total[-1, -1], total[-1, :-1]
    return n, s, n * total[:-1, :-1] - np.outer(s, s), max((c["most"] for c in cells), default=0)


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of a positive semidefinite integer matrix's polynomial, highest power first; tasks share the primes."""
    chosen = enough_primes(matrix)

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["p", "found"])

    table = spark.createDataFrame([(p,) for p in chosen], "p bigint")
    return join_remainders((r["p"], r["found"]) for r in table.mapInArrow(remainders, "p bigint, found array<bigint>").collect())


def fit(vectors: DataFrame, column: str, components: int = 8) -> Whitening:
    """The whitening of integer vectors of one length. Components without variance are left out, so there may be fewer."""
    n, sums, matrix, largest = scatter(vectors, column)
    common = math.gcd(*matrix.ravel().tolist()) or 1
    matrix = matrix // common
    if not matrix.any():
        return Whitening(n, sums, np.zeros((0, len(sums))), np.zeros(0), np.zeros(0), largest)
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), components)
    found, values = eigenvectors(matrix, roots)
    trace = int(np.trace(matrix))
    variances = np.array([float(v * common / n**2) for v in values])
    return Whitening(n, sums, found, variances, np.array([float(v / trace) for v in values]), largest)


def whiten(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """``vectors`` with a struct ``whitened`` in place of their other columns' namesake.

    It holds ``deviation``, the exact sum of ``(n * entry - sum of entries)^2``,
    and ``scores``, the centred vector along each component in units of its
    standard deviation. A deviation beyond 64 bits is an error.
    """
    n, sums = fitted.n, fitted.sums
    projection = (fitted.components / np.sqrt(fitted.variances)[:, None]).T
    widest = 2 * n * max(fitted.largest, 1)
    exact = np.int64 if widest**2 * max(len(sums), 1) < 1 << 63 else object

    @F.pandas_udf("deviation bigint, scores array<double>")
    def scores(rows: pd.Series) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"deviation": pd.Series(dtype="int64"), "scores": pd.Series(dtype=object)})
        centred = np.stack(rows.to_list()).astype(exact) * n - sums.astype(exact)
        deviation = (centred * centred).sum(axis=1)
        found = (centred / n).astype(float) @ projection
        return pd.DataFrame({"deviation": deviation, "scores": list(found)})

    return vectors.withColumn("whitened", scores(column))


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest absolute difference between the covariance of ``whitened.scores`` and the identity; 0 without components."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    score = lambda i: F.col("whitened.scores")[i]
    if not pairs:
        return 0.0
    found = whitened.agg(*(F.covar_pop(score(i), score(j)).alias(f"c{i}_{j}") for i, j in pairs)).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
