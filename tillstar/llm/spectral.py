"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted symmetric matrix is its matrix sign: one on the
space of the eigenvalues above the shift, minus one on the rest. It gives a
projector on each of the two spaces, and the matrix falls apart into two
smaller ones that are split in the same way. The polar factor comes from
dynamically weighted Halley iterations, which need only QR decompositions and
converge in about six steps however close an eigenvalue lies to the shift.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix's polar decomposition."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    # A lower bound on the smallest singular value; too low a bound costs an iteration, too high a one accuracy.
    low = _EPS
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / (square * square))
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        step = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        step = (step + step.T) / 2
        change = np.linalg.norm(step - x)
        x, low = step, min(1.0, low * (a + b * square) / (1 + c * square))
        if 1 - low < 10 * _EPS and change < np.cbrt(_EPS):
            break
    return x


def _split(matrix: np.ndarray, tolerance: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two spaces that ``matrix`` keeps apart, that of the larger eigenvalues first.

    None if all eigenvalues are the same within ``tolerance``.
    """
    size = len(matrix)
    middle, radius = np.trace(matrix) / size, np.linalg.norm(matrix - np.trace(matrix) / size * np.eye(size))
    if radius <= tolerance:
        return None
    # The mean lies between the eigenvalues, unless one of them meets it; then shifts beside it are tried.
    for k in range(60):
        shift = middle + radius * (0 if k == 0 else (-1) ** k * 0.7 / size * 0.8 ** (k // 2))
        above = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(above))
        if not 0 < rank < size:
            continue
        # The projector applied to random vectors spans its space; a second time removes what rounding has added.
        basis, _ = np.linalg.qr(above @ np.random.default_rng(k).standard_normal((size, rank)))
        basis, _ = np.linalg.qr(above @ basis, mode="complete")
        upper, lower = basis[:, :rank], basis[:, rank:]
        if np.linalg.norm(lower.T @ matrix @ upper) <= tolerance:
            return upper, lower
    raise ArithmeticError("the matrix can't be split; is it symmetric and finite?")


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order, and the matrix whose columns are their unit eigenvectors."""
    size = len(matrix)
    if not size:
        return np.zeros(0), np.zeros((0, 0))
    tolerance = 20 * size * _EPS * np.linalg.norm(matrix)
    vectors = np.zeros((size, size))
    todo, done = [(matrix, np.eye(size))], 0
    while todo:
        block, basis = todo.pop()
        spaces = _split(block, tolerance) if len(block) > 1 else None
        if spaces is None:
            vectors[:, done : done + len(block)] = basis
            done += len(block)
            continue
        # The last one is taken up first, so the larger eigenvalues go there.
        for space in spaces[::-1]:
            inner = space.T @ block @ space
            todo.append(((inner + inner.T) / 2, basis @ space))
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
