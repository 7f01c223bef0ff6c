"""Whitening against a dense eigenvalue solver and exact integer sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from wardline.llm import whitening
from wardline.llm.bidiagonal import leading_directions

SCHEMA = "vec_id bigint, embedding array<float>, x string, n int"


def brute_force(rows):
    """Exact deviations, and the components' variances and directions from the covariance."""
    kept = [(i, [math.floor(64 * c) + 1_000_000 for c in map(float, v)]) for i, v in rows
            if v and all(c is not None and math.isfinite(c) for c in v)]
    distinct = sorted({tuple(x) for _, x in kept})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    deviation = [sum((n * c - s)**2 for c, s in zip(x, sums)) for _, x in kept]
    centred = np.array([[(n * c - s) / n for c, s in zip(x, sums)] for x in distinct])
    e, v = np.linalg.eigh(centred.T @ centred / n)
    of_rows = np.array([[(n * c - s) / n for c, s in zip(x, sums)] for _, x in kept])
    return kept, n, deviation, e[::-1], v[:, ::-1], of_rows


def check(df, rows, components=16):
    kept, n, deviation, e, v, centred = brute_force(rows)
    count = min(components, int((e > e[0] * 1e-20).sum()), len(e))
    got = sorted((r["vec_id"], r["component"], r["deviation"], r["whitened"], r["n"],
                  r["explained"], r["identity_error"]) for r in df.collect())
    assert len(got) == len(kept) * count
    want = sorted((i, c + 1, d, row) for row, ((i, _), d) in enumerate(zip(kept, deviation))
                  for c in range(count))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert {g[4] for g in got} == {n} and len({g[6] for g in got}) == 1 and got[0][6] < 1e-9
    for c in range(count):
        mine = [g for g in got if g[1] == c + 1]
        values = np.array([g[3] for g in mine])
        other = np.array([centred[w[3]] @ v[:, c] for w in want if w[1] == c + 1]) / np.sqrt(e[c])
        sign = np.sign(values @ other)
        assert np.allclose(values, sign * other, atol=1e-7)
        assert mine[0][5] == pytest.approx(e[c] / e.sum(), rel=1e-9)


def test_given_embeddings(spark, sf001):
    rows = [(r["vec_id"], r["embedding"]) for r in
            spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    check(whitening.whitened_embeddings(spark, sf001), rows)


def test_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=5).round(2).tolist()) for i in range(60)]
    rows += [*rows[:20], rows[0], (100, None), (101, [None, 1.0, 1.0, 1.0, 1.0]),
             (102, [float("nan")] * 5), (103, [float("inf"), 0.0, 0.0, 0.0, 0.0]), (104, [])]
    df = spark.createDataFrame([(i, v, "clash", 1) for i, v in rows], SCHEMA).repartition(7)
    rows = [(i, None if v is None else [None if c is None else float(np.float32(c)) for c in v])
            for i, v in rows]
    check(whitening.whiten(df), rows)
    other_length = spark.createDataFrame([(200, [1.0, 2.0], "", 0)], SCHEMA)
    check(whitening.whiten(df.unionByName(other_length)), rows)


def test_large_entries_leave_deviation_unset(spark):
    df = spark.createDataFrame([(i, [1e30 * (i % 3), float(i)], "", 0) for i in range(9)], SCHEMA)
    rows = whitening.whiten(df).collect()
    assert len(rows) == 18 and all(r["deviation"] is None for r in rows)
    assert all(math.isfinite(r["whitened"]) for r in rows)


def test_no_variance_gives_no_rows(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0], "", 0) for i in range(3)], SCHEMA)
    assert whitening.whiten(df).collect() == []
    assert whitening.whiten(df.limit(0)).collect() == []


def hard_matrices():
    rng = np.random.default_rng(3)
    q = np.linalg.qr(rng.normal(size=(90, 32)))[0]
    steps = np.repeat(np.arange(16, 0, -1.0), 2)
    walk = np.diag(np.abs(np.arange(-10, 11.0)) + 2) + np.eye(21, k=1) + np.eye(21, k=-1)
    return {
        "ordinary": rng.normal(size=(200, 32)), "falling": q * 4.0**-np.arange(32),
        "equal": q, "pairs": q * steps, "close pairs": q * (steps + np.tile([0, 1e-9], 16)),
        "low rank": rng.normal(size=(90, 3)) @ rng.normal(size=(3, 32)),
        "repeated columns": np.repeat(rng.normal(size=(90, 4)), 8, 1),
        "close without small links": np.linalg.cholesky(walk).T, "one": np.array([[-3.0]]),
        "huge": q * 1e150, "zero": np.zeros((40, 3)),
    }


@pytest.mark.parametrize("name", hard_matrices())
def test_solver_on_hard_matrices(name):
    a = hard_matrices()[name]
    values, vectors, total = leading_directions(np.linalg.qr(a, mode="r"), 16)
    exact = np.linalg.svd(a, compute_uv=False)**2
    assert len(values) == min(16, (exact > exact[0] * 1e-24).sum())
    assert np.allclose(values, exact[:len(values)], rtol=1e-11)
    assert total == pytest.approx(exact.sum())
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
    assert np.allclose(a.T @ (a @ vectors), vectors * values, atol=1e-12 * max(exact[0], 1e-9))
