"""Whitening against a direct eigenvalue decomposition, on vectors made up for the tests."""

import numpy as np
import pytest

from tripmart.llm.whitening import SHIFT, STEPS, whitened


def made_up_vectors(n, size, seed):
    """Vectors with a slowly falling spectrum, which is hard to tell apart."""
    rng = np.random.default_rng(seed)
    spread = np.linalg.qr(rng.standard_normal((size, size)))[0] * np.linspace(1, 0.6, size)
    return rng.standard_normal((n, size)) @ spread + 3


@pytest.mark.parametrize(("n", "size", "components"), [(700, 48, 8), (60, 5, 8), (900, 40, 3)])
def test_whitening_equals_a_direct_decomposition(spark, n, size, components):
    vectors = made_up_vectors(n, size, seed=n)
    odd = [(-1, None), (-2, [float("nan")] * size), (-3, [None] * size), (-4, []), (-5, [1.0]), (-6, [float("inf")] + [0.0] * (size - 1))]
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)] + [(i, v, 2.0) for i, v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened double").repartition(3)
    got = whitened(table, components).collect()
    x = np.floor(STEPS * vectors).astype(np.int64) + SHIFT
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    count = min(components, size)
    values, directions = values[::-1][:count], directions[:, ::-1][:, :count]
    expected = centred @ directions / np.sqrt(values)
    assert len(got) == n * count and {r.n for r in got} == {n}
    ours = np.zeros((n, count))
    deviation = {}
    for r in got:
        ours[r.vec_id, r.component - 1] = r.whitened
        deviation[r.vec_id] = r.deviation
        assert abs(r.explained / (values[r.component - 1] / np.square(centred).sum() * n) - 1) < 1e-10 and r.identity_error < 1e-9
    assert np.abs(ours * np.sign((ours * expected).sum(axis=0)) - expected).max() < 1e-9
    assert deviation == {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0), strict=True)) for i, row in enumerate(x)}


def test_vectors_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitened(spark.createDataFrame([], schema)).count() == 0
    assert whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0]), (2, None)], schema)).collect()
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9))) for r in line) == [(1, 1, 1.0), (2, 1, 1.0)]
