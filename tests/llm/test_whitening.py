"""Whitening against a direct eigendecomposition of made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from cardledger.llm import whitening
from cardledger.llm.whitening import Spectrum, whiten

SCHEMA = "vec_id long, embedding array<double>, x string, n string"


def test_updates_and_combination_keep_the_scatter():
    rng = np.random.default_rng(1)
    rows = rng.standard_normal((300, 12)) * np.arange(1, 13) + 50
    rows[40:80] = rows[3]  # many equal vectors
    rows[:, 5] = rows[:, 6]  # a direction without variance
    rows[:, 7] = 4
    parts = [Spectrum.empty(12) for _ in range(3)]
    for i, row in enumerate(rows):
        parts[i % 2].add(row)
    parts[2].add(rows[0])
    total = parts[0]
    for part in parts[1:]:
        total.combine(part)
    every = np.vstack([rows, rows[:1]])
    off = every - every.mean(0)
    assert total.n == 301 and np.allclose(total.mean, every.mean(0), rtol=1e-12)
    assert np.allclose(total.axes @ np.diag(total.values) @ total.axes.T, off.T @ off, atol=1e-9 * total.values[-1])
    assert np.allclose(total.axes.T @ total.axes, np.eye(12), atol=1e-11)


def test_matches_a_direct_solution(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((500, 8)) @ rng.standard_normal((8, 8))
    vectors[100:130] = vectors[7]
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0, 2.0]]
    rows = [(i, v, "clash", "clash") for i, v in enumerate([*vectors.tolist(), *odd])]
    got = whiten(spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(5), 6).collect()
    x = np.floor(64 * np.vstack([vectors, vectors[:1]])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    off = x - sums / n
    values, axes = np.linalg.eigh(off.T @ off / n)
    want = (off @ axes / np.sqrt(values))[:, ::-1][:, :6]
    rows = sorted(got)
    assert [r.vec_id for r in rows] == sorted([*range(500), 0]) and {r.n for r in rows} == {n}
    found = np.array([r.whitened for r in rows])
    want = np.vstack([want[:1], want[-1:], want[1:-1]])
    assert np.allclose(found * np.sign(found[5] * want[5]), want, atol=1e-9)
    assert np.allclose(rows[0].explained, values[::-1][:6] / values.sum(), rtol=1e-10) and rows[0].identity_error < 1e-9
    assert [int(r.deviation) for r in rows[2:]] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in x[1:-1]]


def test_deviation_beyond_64_bits():
    off = np.array([[3 * 10 ** 9, -4 * 10 ** 9], [5, 12]])
    assert [int(v) for v in whitening.squared_deviation(off).to_pylist()] == [25 * 10 ** 18, 169]


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [[0.0, 0.0]] * 2])
def test_vectors_without_variance(spark, vectors):
    rows = whiten(spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()
    assert [(r.vec_id, r.whitened, r.deviation) for r in sorted(rows)] == [(i, [], 0) for i, v in enumerate(vectors) if v]


def test_one_dimension_with_variance(spark):
    rows = whiten(spark.createDataFrame([(i, [float(i), 1.0]) for i in range(3)], "vec_id long, embedding array<float>")).collect()
    assert np.allclose(np.abs([r.whitened[0] for r in sorted(rows)]), [1.5 ** 0.5, 0, 1.5 ** 0.5]) and len(rows[0].whitened) == 1
