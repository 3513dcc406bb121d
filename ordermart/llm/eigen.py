"""Leading eigenpairs of a symmetric matrix: tridiagonal form, bisection, inverse iteration.

The matrix is reduced to a tridiagonal one by reflections. The signs met while
factorising `T - x` count how many eigenvalues lie below x (Sturm's theorem), so
each wanted eigenvalue is found by bisection without computing the others. Its
vector comes from inverse iteration; vectors of eigenvalues that lie close
together are made orthogonal to each other, as iteration alone would not.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps
# Eigenvalues closer than this part of the matrix's norm form a cluster.
CLUSTER_GAP = 1e-3
INVERSE_STEPS = 5


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(diagonal, off-diagonal, unit normals of the reflections) of an equal-valued tridiagonal matrix."""
    a = np.array(matrix, dtype=float)
    normals = []
    for k in range(len(a) - 2):
        normal = a[k + 1 :, k].copy()
        length = np.linalg.norm(normal)
        normal[0] += np.copysign(length, normal[0])
        size = np.linalg.norm(normal)
        if size:
            normal /= size
            block = a[k + 1 :, k + 1 :]
            moved = block @ normal
            moved -= (normal @ moved) * normal
            block -= 2 * (np.outer(normal, moved) + np.outer(moved, normal))
            a[k + 1, k] = -np.copysign(length, a[k + 1, k])
        normals.append(normal)
    return np.diag(a).copy(), np.diag(a, -1).copy(), normals


def count_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each x."""
    tiny = EPSILON * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0), np.finfo(float).tiny)
    below, pivot = np.zeros(len(x), dtype=int), np.ones(len(x))
    for d, e in zip(diagonal, np.concatenate([[0.0], beside])):
        pivot = d - x - e * e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The `count` largest eigenvalues, falling, each bisected until no double lies between its bounds."""
    reach = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    margin = EPSILON * len(diagonal) * np.abs(diagonal).max()
    low = np.full(count, (diagonal - reach).min() - margin)
    high = np.full(count, (diagonal + reach).max() + margin)
    rank = len(diagonal) - 1 - np.arange(count)  # so many eigenvalues are smaller
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, beside, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solves (T - shift) y = right by elimination with row exchanges; zero pivots become `tiny`."""
    n = len(diagonal)
    rows = []  # (pivot, next, one after next, right side)
    pivot, after, value = diagonal[0] - shift, beside[0] if n > 1 else 0.0, right[0]
    for k in range(1, n):
        below = (beside[k - 1], diagonal[k] - shift, beside[k] if k < n - 1 else 0.0, right[k])
        if abs(pivot) >= abs(below[0]):
            pivot = pivot if abs(pivot) > tiny else tiny
            rows.append((pivot, after, 0.0, value))
            part = below[0] / pivot
            pivot, after, value = below[1] - part * after, below[2], below[3] - part * value
        else:
            rows.append(below)
            part = pivot / below[0]
            pivot, after, value = after - part * below[1], -part * below[2], value - part * below[3]
    rows.append((pivot if abs(pivot) > tiny else tiny, 0.0, 0.0, value))
    out = np.zeros(n + 2)
    for k in range(n - 1, -1, -1):
        pivot, after, further, value = rows[k]
        out[k] = (value - after * out[k + 1] - further * out[k + 2]) / pivot
    return out[:n]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows."""
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0.0)
    if not count or not scale:
        return np.zeros(count), np.eye(len(matrix))[:count]
    diagonal, beside, normals = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, beside, count)
    norm = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0.0)
    random = np.random.default_rng(0)
    vectors = np.zeros((count, len(matrix)))
    first = 0  # of the cluster
    for k in range(count):
        if k and values[k - 1] - values[k] > CLUSTER_GAP * norm:
            first = k
        vector = random.standard_normal(len(matrix))
        for _ in range(INVERSE_STEPS):
            vector = _solve_shifted(diagonal, beside, values[k], vector / np.linalg.norm(vector), EPSILON * norm)
            vector /= np.linalg.norm(vector)
            for _ in range(2):  # the second time removes what rounding left
                vector -= vectors[first:k].T @ (vectors[first:k] @ vector)
        vectors[k] = vector / np.linalg.norm(vector)
    for at in range(len(normals) - 1, -1, -1):
        normal = normals[at]
        vectors[:, at + 1 :] -= 2 * np.outer(vectors[:, at + 1 :] @ normal, normal)
    return values * scale, vectors
