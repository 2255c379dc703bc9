"""Whitening against numpy on the full list of vectors.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolap.llm.queries import whitened_vectors
from aerolap.llm.whitening import fixed_point, whiten


@pytest.fixture(scope="module")
def vectors():
    """Correlated vectors, a third of them copies of one."""
    rng = np.random.default_rng(4)
    own = (rng.normal(size=(80, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    return np.vstack([own, np.repeat(own[:1], 40, 0)])


def expected(x, fit, components):
    mean = fit.mean(0)
    centred = fit - mean
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    return (x - mean) @ directions / np.sqrt(values), values / np.trace(centred.T @ centred / len(fit))


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_copies_count_as_often_as_asked(spark, vectors, weigh_copies):
    # Columns named like those of the result must not get in the way.
    rows = spark.createDataFrame([(i, v.tolist(), "a", 0) for i, v in enumerate(vectors)],
                                 "vec_id int, embedding array<float>, x string, rows int")
    got = whiten(rows, fixed_point(F.col("embedding"), 1024, 100_000), 3, weigh_copies).orderBy("vector.vec_id").collect()
    x = np.floor(1024 * vectors.astype(float)) + 100_000
    fit = x if weigh_copies else np.unique(x, axis=0)
    white, explained = expected(x, fit, 3)
    made = np.array([r.whitened for r in got])
    assert np.allclose(made * np.sign((made * white).sum(0)), white, atol=1e-9)
    assert np.allclose([r.explained for r in got], explained)
    assert {r.n for r in got} == {len(fit)} and got[0].identity_error < 1e-9
    sums = [int(s) for s in fit.sum(0)]
    assert [r.deviation for r in got] == [sum((len(fit) * int(c) - s) ** 2 for c, s in zip(v, sums)) for v in x]


def test_odd_vectors_are_left_out(spark, vectors, scratch_dir):
    bad = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(bad)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = whitened_vectors(spark, scratch_dir).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in range(len(vectors)) for c in range(1, 7)]
    assert got[0].identity_error < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    schema = "vec_id int, x array<bigint>"
    alike = whiten(spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], schema), F.col("x")).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in alike] == [(2, 0, [], [])] * 2
    one_way = whiten(spark.createDataFrame([(1, [0, 5]), (2, [2, 5])], schema), F.col("x")).orderBy("vector.vec_id").collect()
    assert np.allclose(np.abs([r.whitened for r in one_way]), [[1], [1]])
    assert whiten(spark.createDataFrame([], schema), F.col("x")).count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    far = whiten(spark.createDataFrame([(1, [0]), (2, [2 ** 40]), (3, [2 ** 39])], "vec_id int, x array<bigint>"), F.col("x"))
    assert {r.vector.vec_id: r.deviation for r in far.collect()} == {1: None, 2: None, 3: 0}
