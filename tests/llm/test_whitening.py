"""Whitening against an eigenvalue decomposition of all vectors at once, on made-up vectors."""

import numpy as np
import pytest

from trendlens.llm.whitening import fit_whitening, steps_of, whiten

SCHEMA = "vec_id long, embedding array<float>, steps string, whitened string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", None) for i, v in enumerate(vectors)], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    mixed = (rng.normal(size=(300, 6)) * [9, 5, 2, 1, 0.3, 0.1]) @ rng.normal(size=(6, 6)) + 3
    rows = np.round(mixed, 3).astype(np.float32).tolist()
    return [*rows, *rows[:40], rows[0], None, [], [None] * 6, [1.0, float("nan"), 0.0, 0.0, 0.0, 0.0], [float("inf")] * 6, [1.0, 2.0]]


def test_whitening(spark, vectors):
    steps = steps_of(frame(spark, vectors))
    model = fit_whitening(steps)
    got = {r.vec_id: r for r in whiten(steps, model).collect()}
    x = np.array([np.floor(np.array(v, np.float32).astype(float) * 256) for v in vectors[:341]]).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert sorted(got) == list(range(341)) and model.rows == n
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    assert model.identity_error < 1e-9
    expected = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([got[i].whitened for i in range(341)])
    assert np.allclose(found * np.sign(found[0] * expected[0]), expected, atol=1e-9)
    assert [got[i].deviation for i in range(341)] == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_dependent_and_constant_columns(spark):
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(2, 50)) * [[5], [1]]
    steps = steps_of(frame(spark, np.stack([a, a, b, a + b, 0 * a + 7], axis=1).tolist()))
    model = fit_whitening(steps)
    assert len(model.variances) >= 2 and model.explained[:2].sum() > 0.999
    assert model.identity_error < 1e-4


def test_two_directions(spark):
    """Whole numbers, so that columns depend on each other exactly."""
    steps = steps_of(frame(spark, [[float(i), float(2 * i), float(i * i % 7)] for i in range(20)]))
    model = fit_whitening(steps)
    assert len(model.variances) == 2 and model.identity_error < 1e-9


def test_large_entries_stay_exact(spark):
    steps = steps_of(frame(spark, [[3e7, 1.0], [-3e7, 2.0], [3e16, 0.0], [0.0, 0.0]]))
    got = whiten(steps, fit_whitening(steps)).collect()
    assert len(got) == 4 and any(r.deviation is None for r in got)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_nothing_to_fit(spark, vectors):
    assert fit_whitening(steps_of(frame(spark, vectors))) is None
