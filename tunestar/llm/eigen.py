"""Leading eigenvectors of a symmetric matrix that is only known by its products.

Block Jacobi-Davidson: a subspace holds the best approximations so far (Rayleigh-Ritz).
It grows by solutions of correction equations, which ask what is missing in an
approximation at right angles to all of them; MINRES solves these roughly. Pairs whose
residual is down to rounding are locked and left out of the rest.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

#: Approximations improved beside those wanted, so that close eigenvalues don't hide each other.
GUARD = 4
#: Products spent on the correction equations of one round; more of them save fewer rounds than they cost.
INNER = 2
#: The subspace shrinks to its best part beyond this many blocks.
BLOCKS = 10


def leading_pairs(product: Product, size: int, wanted: int, trace: float) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, falling; eigenvectors as columns) of a positive semidefinite matrix.

    `product` multiplies the matrix with the columns it is given, `trace` is its trace.
    Eigenvalues that are zero but for rounding are left out, so there can be fewer than `wanted`.
    """
    tolerance = 8 * np.finfo(float).eps * trace
    width = min(size, wanted + GUARD)
    values, locked = np.zeros(0), np.zeros((size, 0))
    if trace <= 0 or wanted < 1:
        return values, locked
    random = np.random.default_rng(11)
    basis = _added(random.standard_normal((size, width)), locked)
    images = product(basis)
    while True:
        inner = basis.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        residuals = images - basis * ritz
        close = np.linalg.norm(residuals, axis=0) <= tolerance
        if locked.shape[1] + basis.shape[1] == size:
            close[:] = True  # the subspace is the whole space, so only rounding is left
        ready = len(close) if close.all() else int(np.argmin(close))
        values, locked = np.append(values, ritz[:ready]), np.hstack([locked, basis[:, :ready]])
        if len(values) >= min(wanted, size):
            break
        keep = slice(ready, None if basis.shape[1] <= BLOCKS * width else ready + 2 * width)
        basis, images, residuals, ritz = basis[:, keep], images[:, keep], residuals[:, keep], ritz[keep]
        missing = _corrections(product, np.hstack([locked, basis[:, :width]]), ritz[:width], -residuals[:, :width])
        known = np.hstack([locked, basis])
        fresh = _added(missing, known)
        if not fresh.shape[1]:
            fresh = _added(random.standard_normal((size, 1)), known)
        basis, images = np.hstack([basis, fresh]), np.hstack([images, product(fresh)])
    order = np.argsort(-values, kind="stable")[:wanted]
    order = order[values[order] > size * tolerance]
    return values[order], locked[:, order]


def _added(columns: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal columns that span what `columns` add to the orthonormal `known`."""
    room = known.shape[0] - known.shape[1]
    for _ in range(2):
        columns = columns - known @ (known.T @ columns)
        columns = columns / np.maximum(np.linalg.norm(columns, axis=0), np.finfo(float).tiny)
    left, weights, _ = np.linalg.svd(columns, full_matrices=False)
    left = left[:, weights > 1e-8][:, :room]
    left = left - known @ (known.T @ left)
    return np.linalg.qr(left)[0]


def _corrections(product: Product, known: np.ndarray, shifts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """MINRES steps on P (A - shift) P t = wanted, P projecting off `known`; all columns advance together."""

    def off(z: np.ndarray) -> np.ndarray:
        return z - known @ (known.T @ z)

    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast_shapes(a.shape, b.shape)), where=b != 0)

    wanted = off(wanted)
    beta = np.linalg.norm(wanted, axis=0)
    v, v_before = over(wanted, beta), np.zeros_like(wanted)
    solution, w, w_before = np.zeros_like(wanted), np.zeros_like(wanted), np.zeros_like(wanted)
    left, cos, cos_before, sin, sin_before = beta, np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(INNER):
        image = off(product(v) - v * shifts)
        alpha = (v * image).sum(axis=0)
        image = image - alpha * v - beta * v_before
        beta_next = np.linalg.norm(image, axis=0)
        first = cos * alpha - cos_before * sin * beta
        length = np.hypot(first, beta_next)
        second, third = sin * alpha + cos_before * cos * beta, sin_before * beta
        cos_before, cos, sin_before, sin = cos, over(first, length), sin, over(beta_next, length)
        w_before, w = w, over(v - third * w_before - second * w, length)
        solution = solution + cos * left * w
        left = -sin * left
        v_before, v, beta = v, over(image, beta_next), beta_next
    return off(solution)
