"""Whitening of embeddings: uncorrelated components of equal variance.

Corpora hold many copies, and copies have equal vectors.  So equal vectors are
grouped first, the covariance is a weighted matrix product over the distinct ones,
and each distinct vector is whitened once, whatever its number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolap.llm.lookups import look_up
from aerolap.operators.stats import materialize

# Components with less than this share of the variance are rounding noise.
LEAST_SHARE = 1e-12


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """A vector of numbers as whole numbers; NULL if the vector, or one of its entries, is NULL or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


@dataclass
class Moments:
    """Total weight, exact sums and covariance of a weighted list of vectors."""

    weight: int
    sums: np.ndarray
    covariance: np.ndarray


def _matrix(column: pa.ListArray) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _added_up(vectors: DataFrame, column: str, number: str, part) -> np.ndarray:
    """Sums ``part(x, weight)``, a matrix for each batch of vectors, over all tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(_matrix(batch.column(0)), batch.column(1).to_numpy())
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total))), pa.array(list(total))], ["line", "entries"])

    def merge(parts: pa.Table) -> pa.Table:
        return pa.table({"line": parts["line"][:1], "entries": [_matrix(parts["entries"].combine_chunks()).sum(0)]})

    schema = f"line bigint, entries array<{number}>"
    lines = vectors.select(column, "weight").mapInArrow(add, schema)
    return _matrix(lines.groupBy("line").applyInArrow(merge, schema).orderBy("line").toArrow()["entries"].combine_chunks())


def moments(vectors: DataFrame, column: str, number: str) -> Moments:
    """Moments of ``column``, an array of ``number``, by ``weight``; only sums per task leave the executors."""
    totals = _added_up(vectors, column, number, lambda x, w: np.vstack([
        np.full(x.shape[1], w.sum(), x.dtype), (x * w[:, None]).sum(0)]))
    weight, sums = int(totals[0, 0]), totals[1]
    mean = sums / weight

    def products(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred * w[:, None]).T @ centred

    return Moments(weight, sums, _added_up(vectors, column, "double", products) / weight)


def _spread(x: np.ndarray, weight: int, sums: np.ndarray) -> pa.Array:
    """Sum over the entries of (weight * x - sums) squared, exactly; NULL where it exceeds 64 bits."""
    from_mean = weight * x - sums
    return pa.array((from_mean * from_mean).sum(1), mask=np.square(from_mean.astype(float)).sum(1) >= 2.0 ** 63)


def whiten(vectors: DataFrame, x: Column, components: int = 8, weigh_copies: bool = True) -> DataFrame:
    """Whitens the whole-number vectors ``x`` of a table; its row's other columns may have any names.

    Rows whose ``x`` is NULL or empty are left out, and so are those of another length
    than most (the longer of two equally frequent lengths).  The mean and the
    covariance count each vector as often as it occurs, or once each without
    ``weigh_copies``.  Components follow each other by falling variance; those
    without variance are left out, so equal vectors alone give no values.

    Returns one row per remaining row: ``vector`` (all its columns), ``n`` (the
    weight of the fit), ``deviation`` (``_spread``), ``whitened`` and ``explained``
    (an entry per component), and ``identity_error``: by how much, at most, an entry
    of the covariance of ``whitened`` differs from the identity matrix.
    """
    rows = vectors.select(F.struct("*").alias("vector"), x.alias("x")).where(F.size("x") > 0)
    distinct = materialize(rows.groupBy("x").agg(F.count(F.lit(1)).alias("rows")))
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("rows").alias("rows"))
    most = lengths.orderBy(F.desc("rows"), F.desc("length")).first()
    schema = "x array<bigint>, rows bigint, weight bigint, n bigint, deviation bigint, whitened array<double>"
    if most is None:
        return rows.select("vector", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("n", "bigint"), ("deviation", "bigint"), ("whitened", "array<double>"), ("explained", "array<double>"),
            ("identity_error", "double"))])
    distinct = distinct.where(F.size("x") == most["length"]).withColumn(
        "weight", F.col("rows") if weigh_copies else F.lit(1).cast("bigint"))
    fit = moments(distinct, "x", "bigint")
    variance, directions = np.linalg.eigh(fit.covariance)
    share = variance[::-1] / max(np.trace(fit.covariance), np.finfo(float).tiny)
    kept = int((share[:components] > LEAST_SHARE).sum())
    projection = directions[:, ::-1][:, :kept] / np.sqrt(variance[::-1][:kept])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column(0)).reshape(batch.num_rows, len(projection))
            values = (own - fit.sums / fit.weight) @ projection
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array(np.full(len(own), fit.weight)), _spread(own, fit.weight, fit.sums),
                pa.array(list(values), pa.list_(pa.float64()))],
                [*batch.schema.names, "n", "deviation", "whitened"])

    whitened = materialize(distinct.mapInArrow(project, schema))
    error = (float(np.abs(moments(whitened, "whitened", "double").covariance - np.eye(kept)).max()) if kept else 0.0)
    found = look_up(rows, whitened.drop("weight"), "x", F.col("vector"))
    return found.drop("x").withColumns({
        "explained": F.lit(share[:kept].tolist()).cast("array<double>"), "identity_error": F.lit(error)})
