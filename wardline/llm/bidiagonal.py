"""Right singular vectors of a small triangular matrix, through its bidiagonal form.

Householder reflections make the matrix bidiagonal, dqds finds its singular values to high relative
accuracy, and twisted factorisations give the vectors of those that are wanted.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Squared singular values closer than this, relative to their size, have vectors made orthogonal.
CLUSTER_GAP = 1e-3


def leading_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Up to `count` largest squared singular values of `r`, their right vectors, and the total.

    Vectors are columns. Values that are zero up to rounding are left out.
    """
    scale = np.abs(r).max(initial=0.0)
    if scale == 0:
        return np.empty(0), np.empty((len(r), 0)), 0.0
    diagonal, above, turn = bidiagonal_form(r / scale)
    values = squared_singular_values(diagonal, above)
    wanted = [v for v in values[:count] if v > values[0] * (10 * len(r) * EPS)**2]
    vectors = turn @ bidiagonal_vectors(diagonal, above, wanted)
    return np.array(wanted) * scale**2, vectors, float(values.sum()) * scale**2


def bidiagonal_form(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and V of the bidiagonal matrix U' r V."""
    a, size = r.astype(float), len(r)
    turn = np.eye(size)
    for k in range(size):
        mirror = _reflector(a[k:, k])
        a[k:, k:] -= np.outer(mirror, mirror @ a[k:, k:])
        if k + 2 < size:
            mirror = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= np.outer(a[k:, k + 1:] @ mirror, mirror)
            turn[:, k + 1:] -= np.outer(turn[:, k + 1:] @ mirror, mirror)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy(), turn


def _reflector(x: np.ndarray) -> np.ndarray:
    """v of length sqrt(2), or zero, so that x - v (v.x) has zeros below its first entry."""
    length = np.linalg.norm(x)
    v = x.copy()
    v[0] += length if x[0] >= 0 else -length
    size = np.linalg.norm(v)
    return v * (np.sqrt(2) / size) if size else v


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first."""
    found: list[float] = []
    open_blocks = [(list(diagonal**2), list(above**2), 0.0)]
    while open_blocks:
        q, e, shift = open_blocks.pop()
        while q:
            negligible = [i for i, x in enumerate(e) if x <= (10 * EPS)**2 * (shift + q[i + 1])]
            if not e or (negligible and negligible[-1] == len(e) - 1):
                found.append(q.pop() + shift)
                del e[-1:]
                continue
            if negligible:
                cut = negligible[-1] + 1
                open_blocks.append((q[:cut], e[:cut - 1], shift))
                q, e = q[cut:], e[cut:]
            if q[0] < q[-1]:  # small values leave at the end
                q, e = _turned(q, e)
            q, e, taken = _shifted_step(q, e)
            shift += taken
    return np.sort(np.maximum(found, 0))[::-1]


def _turned(q: list[float], e: list[float]) -> tuple[list[float], list[float]]:
    """The same values for the bidiagonal matrix with rows and columns in reverse order."""
    return q[::-1], e[::-1]


def _shifted_step(q: list[float], e: list[float]) -> tuple[list[float], list[float], float]:
    """One dqds step, with the largest tried shift that leaves all values positive."""
    a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
    corner = (a + b) / 2 - np.hypot((a - b) / 2, np.sqrt(c))
    for shift in (corner * (1 - 4 * EPS), corner * 0.75, corner * 0.25, 0.0):
        if shift < 0:
            continue
        new_q, new_e, d = [], [], q[0] - shift
        for after, step in zip(q[1:], e):
            if d < 0:
                break
            new_q.append(d + step)
            ratio = after / new_q[-1] if new_q[-1] else 0.0
            new_e.append(step * ratio)
            d = d * ratio - shift if new_q[-1] else after - shift
        if d >= 0:
            return [*new_q, d], new_e, shift
    raise ArithmeticError("the matrix holds a value that is no number")


def bidiagonal_vectors(diagonal: np.ndarray, above: np.ndarray, values: list[float]) -> np.ndarray:
    """Unit right singular vectors, as columns, for squared singular values in falling order."""
    size = len(diagonal)
    vectors = np.zeros((size, len(values)))
    tops = np.concatenate([[0], np.flatnonzero(np.abs(above) <= EPS * np.abs(diagonal).max()) + 1,
                           [size]])
    blocks = [slice(a, b) for a, b in zip(tops[:-1], tops[1:])]
    for j, value in enumerate(values):
        tries = [(*_twisted(diagonal[b], above[b.start:b.stop - 1], value), b) for b in blocks]
        near = vectors[:, [i for i in range(j) if values[i] - value <= CLUSTER_GAP * value]]
        fitting = [t for t in tries if t[0] <= 1000 * size * EPS * values[0]]
        for _, z, block in sorted(fitting, key=lambda t: t[0]):
            vector = np.zeros(size)
            vector[block] = z
            vector -= near @ (near.T @ vector)
            if np.linalg.norm(vector) > 0.5:
                break
        else:
            vector = _separated(diagonal, above, value, near)
        vector -= near @ (near.T @ vector)
        vectors[:, j] = vector / np.linalg.norm(vector)
    return vectors


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[float, np.ndarray]:
    """Residual and unit vector from the twisted factorisation of B'B - value.

    Factors from the top and from the bottom meet where the matrix is closest to singular.
    """
    size = len(diagonal)
    tiny = EPS * max(np.abs(diagonal).max(), np.sqrt(value), 1e-300)
    a = np.where(np.abs(diagonal) < tiny, tiny, diagonal)
    d, low = a**2, above / a[:-1]
    down, up = np.zeros(size - 1), np.zeros(size - 1)
    s, p = np.full(size, -value), np.full(size, d[-1] - value)
    for i in range(size - 1):
        pivot = s[i] + d[i] or tiny**2
        down[i] = d[i] * low[i] / pivot
        s[i + 1] = down[i] * low[i] * s[i] - value
    for i in range(size - 2, -1, -1):
        ratio = d[i] / (d[i] * low[i]**2 + p[i + 1] or tiny**2)
        up[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - value
    meeting = np.abs(s + p + value)
    r = int(np.argmin(meeting))
    z = np.zeros(size)
    z[r] = 1
    for i in range(r - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(r, size - 1):
        z[i + 1] = -up[i] * z[i]
    length = np.linalg.norm(z)
    return meeting[r] / length, z / length


def _separated(diagonal: np.ndarray, above: np.ndarray, value: float, near: np.ndarray
               ) -> np.ndarray:
    """A vector for a value so close to others that factorisations repeat their vectors."""
    b = np.diag(diagonal) + np.diag(above, 1)
    system = b.T @ b - value * (1 + 4 * EPS) * np.eye(len(diagonal))
    vector = np.random.default_rng(0).standard_normal(len(diagonal))
    for _ in range(6):
        vector -= near @ (near.T @ vector)
        vector = np.linalg.solve(system, vector / np.linalg.norm(vector))
        vector /= np.linalg.norm(vector)
    return vector
