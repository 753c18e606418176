"""Whitening and its eigenvectors against dense linear algebra on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.whitening import fixed_point, leading_eigenpairs, whiten


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int, n long")


@pytest.mark.parametrize(("size", "wanted"), [(300, 12), (64, 32), (4, 32)])
def test_eigenpairs_reach_double_precision(size, wanted):
    rng = np.random.default_rng(size)
    axes, _ = np.linalg.qr(rng.normal(size=(size, size)))
    true = np.sort(rng.gamma(1, 1, size))[::-1]
    true[1] = true[2] = true[0]  # a threefold eigenvalue
    matrix = axes * true @ axes.T
    values, vectors = leading_eigenpairs(lambda v: matrix @ v, size, wanted)
    assert np.allclose(values, true[:wanted], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * true[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_vectors_match_dense_covariance(spark):
    rng = np.random.default_rng(3)
    raw = rng.normal(size=(400, 6)) * [5, 4, 3, 2, 1, 0.5] + 2
    raw[100:200] = raw[100]  # a very common vector
    rows = [(i, v.tolist(), 1, 2) for i, v in enumerate(raw)]
    odd = [(900, None, 1, 2), (901, [None] * 6, 1, 2), (902, [float("nan")] * 6, 1, 2), (903, [1.0, float("inf"), 0.0, 0.0, 0.0, 0.0], 1, 2), (904, [1.0], 1, 2), (905, [], 1, 2)]
    points = frame(spark, rows + odd + [rows[0], (None, rows[1][1], 1, 2)]).withColumn("embedding", fixed_point("embedding", 64, 1_000_000))
    got = whiten(points.repartition(5), components=4).toPandas()
    x = np.floor(64 * np.vstack([raw, raw[:2]])).astype(int) + 1_000_000
    n, centred = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert len(got) == 4 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for k in range(4):
        mine = got[(got["component"] == k + 1) & got["vec_id"].notna()].drop_duplicates("vec_id").sort_values("vec_id")
        want = centred[:400] @ axes[:, k] / np.sqrt(values[k])
        assert np.allclose(mine["whitened"] * np.sign(mine["whitened"].iloc[0] * want[0]), want, atol=1e-8)
        assert np.allclose(mine["explained"], values[k] / centred.var(0).sum())
        assert mine["deviation"].tolist() == ((n * x[:400] - x.sum(0)) ** 2).sum(1).tolist()


def test_vectors_without_variance_give_no_rows(spark):
    equal = [(i, [1.0, 2.0], 1, 2) for i in range(5)]
    for rows in ([], equal, equal[:1], [(1, None, 1, 2)]):
        assert whiten(frame(spark, rows)).count() == 0
    line = whiten(frame(spark, [(i, [float(i), 2.0 * i], 1, 2) for i in range(5)]))
    assert line.agg(F.count("*"), F.max("component")).first() == (5, 1)
