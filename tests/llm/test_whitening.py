"""Eigenpairs against numpy's, and whitening against exact integer arithmetic, on made-up vectors."""

import random
from fractions import Fraction

import numpy as np
import pytest

from ordermart.llm.eigen import leading_eigenpairs
from ordermart.llm.whitening import Moments, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, n long, component string, x string"


def covariances():
    rng = np.random.default_rng(4)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    sample = rng.normal(size=(90, 33)) * rng.uniform(0.1, 9, 33)
    return {
        "one": np.array([[2.5]]),
        "two": np.array([[2.0, 1], [1, 2]]),
        "sample": sample.T @ sample,
        "equal": np.eye(20) * 3,
        "cluster": turn @ np.diag([5.0] * 10 + [5 + 1e-9] * 4 + [1.0] * 26) @ turn.T,
        "blocks": np.kron(np.eye(8), np.array([[2.0, 1], [1, 2]])),
        "rank one": np.ones((30, 30)),
        "zero": np.zeros((5, 5)),
    }


@pytest.mark.parametrize("name", covariances())
def test_leading_eigenpairs(name):
    matrix = covariances()[name]
    values, vectors = leading_eigenpairs(matrix, 16)
    size = max(np.abs(matrix).max(), 1e-300) * len(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], atol=1e-14 * size)
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-13)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-13 * size)


def test_parts_merge_as_if_the_mean_were_known():
    x = np.random.default_rng(1).integers(0, 50, (101, 6)) + 10**11  # a mean that plain sums of squares can't bear
    merged = Moments.of(x[:7]) + Moments.of(x[7:40]) + Moments.of(x[40:])
    assert np.allclose(merged.covariance, np.cov((x - 10**11).T, bias=True), rtol=1e-12)


def made_up_rows():
    rng = random.Random(5)
    rows = [(k, [rng.gauss(0, 1 + d) for d in range(6)], 0, "", "") for k in range(300)]
    rows += [(1000 + k, rows[0][1], 0, "", "") for k in range(500)]  # copies of one vector
    rows += [(None, rows[1][1], 0, "", ""), rows[2]]
    left_out = [None, [], [1.0, None] + [0.0] * 4, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    return rows, [(5000 + k, e, 0, "", "") for k, e in enumerate(left_out)]


def test_whitening_is_exact_and_counts_copies_once(spark):
    rows, left_out = made_up_rows()
    data = spark.createDataFrame(rows + left_out, SCHEMA)
    found = whiten_embeddings(data.repartition(5)).collect()
    steps = {r["vec_id"]: [int(np.floor(64 * float(c))) + 1_000_000 for c in r["embedding"]] for r in data.collect()[: len(rows)]}
    fit = np.array(sorted({tuple(x) for x in steps.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 6 * len(rows)
    signs = {}
    for r in found:
        k = r["component"]
        x = steps[r["vec_id"]]
        assert r["n"] == n and int(r["deviation"]) == sum((n * a - int(s)) ** 2 for a, s in zip(x, sums))
        centred = [float(Fraction(n * a - int(s), n)) for a, s in zip(x, sums)]
        want = float(np.dot(centred, vectors[:, -k]) / np.sqrt(values[-k]))
        sign = signs.setdefault(k, 1 if abs(r["whitened"] - want) < 1e-9 else -1)
        assert r["whitened"] == pytest.approx(sign * want, abs=1e-9)
        assert r["explained"] == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_without_variance_there_are_no_components(spark):
    _, left_out = made_up_rows()
    assert whiten_embeddings(spark.createDataFrame(left_out[:1], SCHEMA)).count() == 0
    assert whiten_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    same = [(k, [1.0, 2.0], 0, "", "") for k in range(4)]
    assert whiten_embeddings(spark.createDataFrame(same, SCHEMA)).count() == 0
    line = whiten_embeddings(spark.createDataFrame(same + [(9, [3.0, 6.0], 0, "", "")], SCHEMA))
    assert {r["component"] for r in line.collect()} == {1}  # all vectors lie on a line


def test_huge_entries_and_deviations(spark):
    rows = [(k, [3e38 if k % 2 else -3e38, float(k)], 0, "", "") for k in range(6)]
    found = whiten_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert max(int(r["deviation"]) for r in found) > 2**63
