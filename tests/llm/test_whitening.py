"""Whitening against a plain eigenvalue decomposition."""

import math

import numpy as np
import pytest

from mendtab.llm.whitening import fit_whitening, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def plain(rows):
    x = np.floor(1024 * np.array(rows, np.float32).astype(float)).astype(int) + 100_000
    away = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / len(x))
    n, sums = len(x), x.sum(axis=0)
    return away, values[::-1], vectors[:, ::-1], [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]


def test_components_equal_plain_decomposition(spark):
    rng = np.random.default_rng(1)
    rows = (rng.normal(size=(400, 12)) @ np.diag(np.linspace(3, .2, 12)) + 5).tolist()
    odd = [None, [], [1.0], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [3e38] * 12]
    vectors = spark.createDataFrame([(k, v, "x") for k, v in enumerate(rows + odd)], SCHEMA).repartition(7)
    model = fit_whitening(vectors, components=5)
    got = {r.id: r for r in whiten_vectors(vectors, model).collect()}
    away, values, axes, deviations = plain(rows)
    assert model.n == 400 and sorted(got) == list(range(400))
    assert [int(got[k].deviation) for k in range(400)] == deviations
    assert np.allclose(model.variances, values[:5], rtol=1e-12) and model.total_variance == pytest.approx(values.sum(), rel=1e-12)
    expected = away @ axes[:, :5] / np.sqrt(values[:5])
    made = np.array([got[k].whitened for k in range(400)])
    assert np.allclose(made * np.sign((made * expected).sum(axis=0)), expected, atol=1e-9)
    assert model.identity_error < 1e-10


def test_small_variances_keep_their_digits(spark):
    """Variances 14 orders apart: those of a plain Gram matrix would be lost in rounding."""
    x = [[2.0 ** 20 * (-1) ** k, (-1) ** (k // 2) / 1024 * 3, 0.0] for k in range(64)]
    model = fit_whitening(spark.createDataFrame([(k, v, "") for k, v in enumerate(x)], SCHEMA))
    assert model.variances == pytest.approx([float(1 << 60), 9.0], rel=1e-9)  # the constant entry gives no component


def test_tables_without_variance(spark):
    assert fit_whitening(spark.createDataFrame([], SCHEMA)) is None
    assert fit_whitening(spark.createDataFrame([(1, None, ""), (2, [math.nan], "")], SCHEMA)) is None
    equal = spark.createDataFrame([(k, [1.0, 2.0], "") for k in range(3)], SCHEMA)
    model = fit_whitening(equal)
    assert model.n == 3 and len(model.variances) == 0
    assert [(r.deviation, r.whitened) for r in whiten_vectors(equal, model).collect()] == [(0, [])] * 3


def test_deviations_beyond_64_bits(spark):
    x = [[float(1 << 30), 0.0], [0.0, 0.0], [0.0, float(1 << 30)]]
    vectors = spark.createDataFrame([(k, v, "") for k, v in enumerate(x)], SCHEMA)
    got = {r.id: int(r.deviation) for r in whiten_vectors(vectors, fit_whitening(vectors)).collect()}
    assert got == {0: 5 << 80, 1: 2 << 80, 2: 5 << 80}
