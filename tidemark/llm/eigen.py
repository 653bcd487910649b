"""Leading eigenvectors of a symmetric matrix small enough for one machine."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder's reduction: diagonal, off-diagonal and the orthogonal ``q`` with matrix = q t q'."""
    a, n = matrix.astype(float).copy(), len(matrix)
    q, negligible = np.eye(n), EPS * EPS * np.abs(a).max(initial=0)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        size = np.linalg.norm(v)
        if size <= negligible:
            continue
        v[0] += np.copysign(size, v[0])
        v /= np.linalg.norm(v)
        p = a[k + 1 :, k + 1 :] @ v
        w = 2 * (p - (v @ p) * v)
        a[k + 1 :, k + 1 :] -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] = a[k, k + 1 :] = 0
        a[k + 1, k] = a[k, k + 1] = -np.copysign(size, v[0])
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The greatest eigenvalues of a tridiagonal matrix, falling, by bisection on Sturm counts."""
    n = len(diagonal)
    reach = np.abs(np.r_[0, off]) + np.abs(np.r_[off, 0])
    scale = np.abs(diagonal).max() + reach.max()
    low = np.full(count, (diagonal - reach).min() - EPS * scale)
    high = np.full(count, (diagonal + reach).max() + EPS * scale)
    least = EPS * EPS * scale + np.finfo(float).tiny
    above = np.arange(1, count + 1)
    for _ in range(120):
        middle = (low + high) / 2
        pivot, below = np.ones(count), np.zeros(count, int)
        for i in range(n):
            pivot = diagonal[i] - middle - (off[i - 1] ** 2 / pivot if i else 0)
            pivot = np.where(np.abs(pivot) < least, -least, pivot)
            below += pivot < 0
        enough = n - below >= above
        low, high = np.where(enough, middle, low), np.where(enough, high, middle)
        if (high - low <= 2 * EPS * np.maximum(np.abs(low), np.abs(high)) + least).all():
            break
    return (low + high) / 2


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and their unit vectors as columns.

    Inverse iteration finds each vector of the tridiagonal form.  Vectors of
    close eigenvalues are kept orthogonal to each other.
    """
    n = len(matrix)
    size = np.abs(matrix).max(initial=0) or 1.0
    diagonal, off, q = tridiagonal(matrix / size)
    values = leading_eigenvalues(diagonal, off, min(count, n))
    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    rng = np.random.default_rng(1)
    vectors, cluster = np.zeros((n, len(values))), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3:
            cluster = k
        near = vectors[:, cluster:k]
        # Equal eigenvalues are told apart by a shift within rounding error, which also keeps the system solvable.
        shift = 8 * (k - cluster + 1) * EPS
        inverse = None
        while inverse is None:
            try:
                inverse = np.linalg.inv(t - (value - shift) * np.eye(n))
            except np.linalg.LinAlgError:
                shift *= 1.5
        x = rng.standard_normal(n)
        for _ in range(5):
            x = inverse @ x
            for _ in range(3):
                x /= np.linalg.norm(x)
                x -= near @ (near.T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    return size * values, q @ vectors
