"""Leading singular values and right singular vectors of a square matrix.

Householder reflections make the matrix bidiagonal, differential quotient-difference steps
with shifts (dqds) find its singular values to high relative accuracy, and a twisted
factorisation gives the vector of each value without iterating.
"""

from __future__ import annotations

import math

import numpy as np

EPS = float(np.finfo(float).eps)
TINY = 1e-300
# Values closer than this, relative to their size, have vectors that are made orthogonal.
CLOSE = 1e-3


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, upper diagonal, and the reflections applied from the right."""
    work, size, right = matrix.astype(float), len(matrix), []

    def reflection(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += math.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length > 0 else v

    for k in range(size):
        v = reflection(work[k:, k])
        work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        if k < size - 1:
            v = reflection(work[k, k + 1 :])
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ v, v)
            right.append(v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One dqds step, with its intermediate values; None if the shift was too large."""
    new_q, new_e, between, d = [], [], [], q[0] - shift
    for i, off in enumerate(e):
        if d < 0:
            return None
        between.append(d)
        new_q.append(d + off)
        ratio = q[i + 1] / max(new_q[i], TINY)
        new_e.append(off * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e, [*between, d])


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, the largest first."""
    scale = max(float(np.max(np.abs(diagonal), initial=0)), float(np.max(np.abs(upper), initial=0)))
    if scale == 0:
        return np.zeros(len(diagonal))
    blocks = [([float(x) for x in (diagonal / scale) ** 2], [float(x) for x in (upper / scale) ** 2], 0.0)]
    found: list[float] = []
    while blocks:
        q, e, moved = blocks.pop()
        while len(q) > 1:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS**2 * max(moved + min(q[i], q[i + 1]), TINY)), None)
            if cut is not None:
                blocks.append((q[: cut + 1], e[:cut], moved))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            # The plain step's values bound the smallest eigenvalue from below.
            plain = _step(q, e, 0.0)
            bound = 0.0 if min(plain[2]) <= TINY else 1 / sum(1 / d for d in plain[2])
            shift = bound * (1 - 4 * EPS * len(q))
            shifted = _step(q, e, shift) if shift > EPS * moved else None
            q, e, moved = (*plain[:2], moved) if shifted is None else (*shifted[:2], moved + shift)
        found.append(moved + q[0])
    return np.sort(found)[::-1] * scale**2


def _twisted(q: np.ndarray, ratio: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of (B'B - value) from the top and from the bottom, and the residual that a
    vector has if the two meet at each position.  Pivots of zero are moved by less than
    rounding does."""
    size = len(q)
    down, up, top, bottom = np.zeros(size - 1), np.zeros(size - 1), np.empty(size), np.empty(size)
    s, p = -value, q[-1] - value
    for i in range(size - 1):
        top[i] = s
        pivot = s + q[i]
        down[i] = q[i] * ratio[i] / (pivot or EPS**2)
        s = down[i] * ratio[i] * s - value
    top[-1] = s
    for i in range(size - 2, -1, -1):
        bottom[i + 1] = p = p or EPS**2
        part = q[i] / (q[i] * ratio[i] ** 2 + p or EPS**2)
        up[i] = ratio[i] * part
        p = p * part - value
    bottom[0] = p
    return down, up, np.abs(top + bottom + value)


def _vector(down: np.ndarray, up: np.ndarray, at: int) -> np.ndarray:
    z = np.zeros(len(down) + 1)
    z[at] = 1.0
    for i in range(at - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(at, len(down)):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values, the largest first, and their right singular vectors as rows.

    Each vector's largest entry is positive.  Vectors of equal values are any orthogonal
    ones that span the same space."""
    diagonal, upper, right = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, upper)[:count]
    size, scale = len(diagonal), math.sqrt(values[0]) if len(values) and values[0] > 0 else 1.0
    diagonal, upper = diagonal / scale, upper / scale
    diagonal[np.abs(diagonal) < EPS] = EPS
    q, ratio = diagonal**2, upper / diagonal[:-1]
    found: list[np.ndarray] = []
    for k, value in enumerate(values / scale**2):
        near = [found[j] for j in range(k) if values[j] / scale**2 - value <= CLOSE * value + EPS]
        down, up, residual = _twisted(q, ratio, float(value))
        best, best_left = None, 0.0
        for at in np.argsort(residual):
            z = _vector(down, up, int(at))
            for _ in range(2):
                for other in near:
                    z = z - (z @ other) * other
            left = float(np.linalg.norm(z))
            if left > best_left:
                best, best_left = z / left, left
            # Enough of the vector is new, so rounding in the others does not show.
            if best_left > 0.1:
                break
        found.append(best if best is not None else np.eye(size)[k])
    vectors = np.array(found).reshape(len(values), size)
    for k in range(size - 2, -1, -1):
        vectors[:, k + 1 :] -= 2 * np.outer(vectors[:, k + 1 :] @ right[k], right[k])
    largest = vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)] if len(vectors) else np.ones(0)
    return values, vectors * np.sign(largest)[:, None]
