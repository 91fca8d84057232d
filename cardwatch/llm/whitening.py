"""Whitened embeddings: the main directions of variation, each with variance one.

Equal vectors are grouped first. The covariance is fitted over the distinct
vectors, each weighing one or its number of copies; every distinct vector is
whitened once, and the result is joined back to the rows. What reaches the driver
is one matrix of the vectors' length squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored

# A vector that makes up more than one in so many rows is joined on its own; there are at most so many.
_COMMON = 100


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _sums(fit: DataFrame) -> tuple[int, np.ndarray]:
    """Total weight and exact weighted sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                weight = batch.column(1).to_numpy()
                sums = np.concatenate([[weight.sum()], weight @ _matrix(batch.column(0))])
                yield pa.record_batch([pa.array(np.arange(len(sums)) - 1), pa.array(sums)], ["place", "total"])

    parts = fit.select("x", "weight").mapInArrow(add, "place long, total long")
    found = [row["total"] for row in parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()]
    return found[0], np.array(found[1:], dtype=np.int64)


def _covariance(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance with divisor ``n``; each batch is centred, then multiplied with itself."""
    size = len(sums)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch.column(0)) - sums / n
            total += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        upper = np.triu_indices(size)
        yield pa.record_batch([pa.array(upper[0] * size + upper[1]), pa.array(total[upper])], ["place", "total"])

    parts = fit.select("x", "weight").mapInArrow(multiply, "place long, total double")
    summed = parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toArrow()
    half = np.zeros(size * size)
    half[summed.column("place").to_numpy()] = summed.column("total").to_numpy() / n
    half = half.reshape(size, size)
    return half + np.triu(half, 1).T


def whiten(
    rows: DataFrame, vector: str, *keep: Column | str, components: int = 4, step: float = 1 / 256, count_copies: bool = False
) -> DataFrame:
    """The columns ``keep`` with ``whitened``: an array of the first ``components`` whitened coordinates.

    Vectors are first rounded down to whole multiples of ``step``, which makes
    near-equal ones equal and all sums exact (multiples are expected below 2**40).
    Further columns, equal in all rows: ``n`` (total weight of the fit),
    ``explained`` (share of the variance of each component) and
    ``identity_error`` (largest difference between the covariance of the
    whitened fit vectors and the identity). ``deviation`` is the squared distance
    of ``n`` times the vector, in steps, from the fit's sum; null where no long holds it.

    Rows whose vector is null or empty, has a null or non-finite entry, or has
    another length than most are left out. Directions in which the vectors do not
    vary give no component; with fewer than two different vectors there is none, and
    ``whitened`` is empty. No rows give no rows.
    """
    sound = ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    x = F.transform(vector, lambda c: F.floor(c.cast("double") / step))
    placed = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & sound).select(F.struct(*keep).alias("row"), x.alias("x"))
    distinct = stored(placed.groupBy("x").agg(F.count(F.lit(1)).alias("copies")), "distinct_vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("copies")).orderBy(F.desc("copies"), F.desc("size"))
    common = lengths.first()
    length, total = (common["size"], common["copies"]) if common else (0, 0)
    fit = distinct.where(F.size("x") == length).withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long"))
    n, sums, values, directions, explained = 0, np.zeros(0, dtype=np.int64), np.zeros(0), None, []
    if total:
        n, sums = _sums(fit)
        covariance = _covariance(fit, n, sums)
        values, directions = np.linalg.eigh(covariance)
        chosen = [i for i in np.argsort(-values)[:components] if values[i] > 1e-12 * max(values[-1], 1e-12)]
        values, directions = values[chosen], directions[:, chosen]
        explained = (values / np.trace(covariance)).tolist() if chosen else []

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column(0))
            largest = int(n) * int(np.abs(vectors).max()) + int(np.abs(sums).max())
            exact = vectors if len(sums) * largest**2 < 2**63 else vectors.astype(object)
            squares = ((exact * int(n) - sums) ** 2).sum(axis=1).tolist()
            white = (vectors - sums / n) @ directions / np.sqrt(values)
            deviation = pa.array([s if s < 2**63 else None for s in squares], pa.int64())
            yield pa.record_batch(
                [*batch.columns, deviation, pa.array(white.tolist(), pa.list_(pa.float64()))],
                ["x", "copies", "weight", "deviation", "whitened"],
            )

    schema = "x array<bigint>, copies long, weight long, deviation long, whitened array<double>"
    white = stored(fit.mapInArrow(project, schema), "whitened_vectors")
    error = _identity_error(white, len(values), n)
    # A very common vector would fill one task of a shuffled join, so the few such vectors are broadcast.
    often = F.col("copies") * _COMMON > total
    results = ["x", "deviation", "whitened"]
    common_vectors = F.broadcast(white.where(often).select(results))
    joined = [
        placed.join(common_vectors, "x"),
        placed.join(common_vectors.select("x"), "x", "left_anti").join(white.where(~often).select(results), "x"),
    ]
    names = rows.select(*keep).columns
    same = [F.lit(int(n)).cast("long").alias("n"), F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
            F.lit(error).alias("identity_error")]
    back = reduce(DataFrame.union, joined)
    return back.select(*[F.col("row")[name].alias(name) for name in names], "whitened", "deviation", *same)


def _identity_error(white: DataFrame, size: int, n: int) -> float:
    """Largest difference between the covariance of the whitened fit vectors and the identity."""
    if not size:
        return 0.0
    w = F.col("weight")
    part = lambda i: F.col("whitened")[i]
    means = white.agg(*[(F.sum(w * part(i)) / n).alias(f"m{i}") for i in range(size)]).first()
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    products = [(F.sum(w * (part(i) - means[i]) * (part(j) - means[j])) / n - float(i == j)).alias(f"c{i}_{j}") for i, j in pairs]
    return max(map(abs, white.agg(*products).first()))
