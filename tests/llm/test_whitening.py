"""Whitening against plain NumPy and Python whole numbers."""

import math
import random

import numpy as np
import pytest

from lendlake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def test_cross_products_are_exact():
    pick = np.random.default_rng(3)
    x = pick.integers(-5000, 300, (777, 5)) * np.array([1, 1, 0, 1 << 30, 3])
    sums, products = whitening.cross_products(x)
    big = x.astype(object)
    assert sums.tolist() == big.sum(axis=0).tolist()
    assert products.tolist() == (big.T @ big).tolist()


def test_whitening_matches_numpy(spark):
    pick = random.Random(5)
    vectors = [[pick.gauss(0, s) for s in (0.5, 0.2, 0.3, 0.01, 0.1, 0.0)] for _ in range(300)]
    rows = [(i, v, "clash", 7) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0], None, None) for i in range(200)]
    rows += [(2000, None, "", 0), (2001, [], "", 0), (2002, [1.0, None, 0.0, 0.0, 0.0, 0.0], "", 0),
             (2003, [math.nan] + [0.0] * 5, "", 0), (2004, [math.inf] + [0.0] * 5, "", 0), (2005, [1.0, 2.0], "", 0),
             (None, vectors[1], "", 0)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    x = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, s = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * 501
    found = {(r["vec_id"], r["component"]): r for r in got}
    for k in range(1, 5):
        want = (x - s / n) @ directions[:, -k] / math.sqrt(values[-k])
        have = np.array([found[i, k]["whitened"] for i in range(300)])
        assert min(abs(have - want).max(), abs(have + want).max()) < 1e-9
        assert found[1007, k]["whitened"] == found[0, k]["whitened"]
        assert found[0, k]["explained"] == pytest.approx(values[-k] / values.sum(), rel=1e-9)
    for i in (0, 17, 299):
        assert int(found[i, 1]["deviation"]) == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[i], s))
    assert {r["n"] for r in got} == {n} and max(r["identity_error"] for r in got) < 1e-9


def test_nothing_to_fit(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert whitening.whiten(empty).collect() == []
    same = spark.createDataFrame([(1, [0.5, 1.0], "", 0), (2, [0.5, 1.0], "", 0)], SCHEMA)
    assert whitening.whiten(same).collect() == []
