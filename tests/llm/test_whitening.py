"""Whitening is checked against NumPy's own eigenvectors and matrices with known ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from loanbook.llm.whitening import eigenvectors, learn_whitening, whiten


def test_close_and_equal_eigenvalues():
    dice = np.random.default_rng(1)
    basis = np.linalg.qr(dice.normal(size=(12, 12)).astype(np.longdouble).astype(float))[0]
    values = np.array([9, 5 + 1e-7, 5, 5 - 1e-9, 3, 3, 3, 1, 1e-3, 1e-6, 0, 0])
    # Rows and columns of extended precision, so that the matrix itself has these vectors.
    q = basis.astype(np.longdouble)
    for _ in range(4):
        q = q @ (1.5 * np.eye(12) - 0.5 * q.T @ q)
    found, vectors = eigenvectors((q * values) @ q.T)
    assert np.allclose(found, values, atol=1e-14) and np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-14)
    right = np.abs(np.einsum("ij,ij->j", vectors, q.astype(float)))
    single = [0, 1, 2, 3, 7, 8, 9]
    assert np.allclose(right[single], 1, atol=1e-14)
    off = vectors[:, single] - q[:, single].astype(float) * np.sign(np.einsum("ij,ij->j", vectors[:, single], q[:, single].astype(float)))
    # Two values differ by 1e-9, which leaves extended precision about as many digits.
    assert np.abs(off[:, [0, 4, 5, 6]]).max() < 1e-12 and np.abs(off).max() < 1e-8
    same = q[:, 4:7].T.astype(float) @ vectors[:, 4:7]
    assert np.allclose(same.T @ same, np.eye(3), atol=1e-13)


def test_against_numpy_with_odd_rows(spark):
    dice = np.random.default_rng(2)
    plain = (dice.normal(size=(300, 5)) * [3, 1, 2, 0.5, 0]).round(3).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(plain + plain[:50] * 20 + odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("x", F.lit("mine"))
    model = learn_whitening(vectors)
    x = np.floor(np.array(plain) * 256).astype(int)
    distinct = np.unique(x, axis=0)
    values, basis = np.linalg.eigh(np.cov(distinct.T, bias=True))
    # The last dimension never varies, so four components are left.
    assert model.n == len(distinct) and len(model.values) == 4 and np.allclose(model.values, values[:0:-1]) and model.identity_error < 1e-12
    got = {r.vec_id: r.whitened for r in whiten(vectors, model).collect()}
    assert len(got) == len(rows) and all(got[i] is None for i in range(len(rows) - len(odd), len(rows)))
    want = (x - distinct.mean(axis=0)) @ basis[:, :0:-1] / np.sqrt(values[:0:-1])
    have = np.array([got[i]["values"] for i in range(300)])
    assert np.allclose(np.abs(have), np.abs(want), atol=1e-9)
    total = distinct.sum(axis=0)
    assert all(got[i].deviation == sum((model.n * int(a) - int(s)) ** 2 for a, s in zip(x[i], total, strict=True)) for i in range(300))


def test_too_little_to_learn_from(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert learn_whitening(none) is None and whiten(none, None).first().whitened is None
    one = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0]), (3, [1e300, 0.0])], "vec_id long, embedding array<double>")
    assert len(learn_whitening(one.limit(0).union(one.filter("vec_id < 3"))).values) == 0
    assert whiten(one, learn_whitening(one.filter("vec_id < 3"))).filter("whitened.deviation = 0").count() == 2
    # A distance too large for a long is null, not wrong.
    assert whiten(one, learn_whitening(one.filter("vec_id < 3"))).filter("vec_id = 3").first().whitened.deviation is None
