"""Largest singular values and right singular vectors of a small square matrix, by way of a bidiagonal one.

Householder reflections bring the matrix to upper bidiagonal form. The differential qd algorithm with shifts finds all
squared singular values to high relative accuracy, and a twisted factorisation at such a value gives its vector.
"""

from __future__ import annotations

import math

import numpy as np

TINY = np.finfo(float).tiny
EPS = np.finfo(float).eps


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and the right factor V, where ``r = U B V'``."""
    a = r.astype(np.float64).copy()
    n = a.shape[1]
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += math.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(u)
        return u / length if length > 0 else u

    for i in range(n):
        u = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(u, u @ a[i:, i:])
        if i < n - 2:
            u = reflector(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ u, u)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd step: the arrays of ``B'B - shift`` after it, and the differences ``d`` on the way."""
    d = q[0] - shift
    new_q, new_e, between = [], [], [d]
    for following, off in zip(q[1:], e):
        total = d + off
        part = d / total if off and total else 1.0
        new_q.append(total)
        new_e.append(off * (following / total) if off and total else 0.0)
        d = following * part - shift
        between.append(d)
    return new_q + [d], new_e, between


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All squared singular values of an upper bidiagonal matrix, from large to small.

    The smallest value is split off again and again. A step without a shift tells two bounds for it: the sum of the
    inverse differences is the trace of the inverse matrix. A shift between the bounds is tried first, and the lower
    bound taken where it was too large.
    """
    q, e = [float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above]
    taken, found = 0.0, []
    while q:
        if len(q) == 1 or e[-1] <= EPS**2 * (taken + q[-1]) or e[-1] < TINY:
            found.append(taken + q.pop())
            if e:
                e.pop()
            continue
        q, e, between = sweep(q, e, 0.0)
        least = min(between)
        if least <= 0:
            continue
        safe = (1 - 4 * EPS * len(q)) / sum(1 / d for d in between)
        for shift in ((safe + least) / 2, safe):
            if taken + shift == taken:
                break
            trial = sweep(q, e, shift)
            if min(trial[2]) > 0:
                q, e, taken = trial[0], trial[1], taken + shift
                break
    return np.sort(np.array(found))[::-1]


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of ``B'B`` for the given eigenvalues, as columns.

    Factorising from both ends and joining the halves where they fit worst gives the vector at once. Where values nearly
    coincide and this leads to a vector found before, some steps of inverse iteration with the same factors, kept at
    right angles to the vectors found before, give another one.
    """
    n = len(diagonal)
    largest = max(float(np.max(diagonal**2, initial=0)), float(np.max(above**2, initial=0)), TINY)
    off = diagonal[:-1] * above
    main = diagonal**2 + np.append(0, above**2)
    out = np.zeros((n, len(values)))
    start = np.random.default_rng(0)
    for j, value in enumerate(values):
        down, up = main - value, main - value  # pivots from the top and from the bottom
        for i in range(1, n):
            down[i - 1] = down[i - 1] or EPS * largest
            down[i] -= off[i - 1] ** 2 / down[i - 1]
        for i in range(n - 2, -1, -1):
            up[i + 1] = up[i + 1] or EPS * largest
            up[i] -= off[i] ** 2 / up[i + 1]
        misfit = down + up - (main - value)
        joint = int(np.abs(misfit).argmin())

        def solve(b: np.ndarray) -> np.ndarray:
            z = b.copy()
            for i in range(joint):
                z[i + 1] -= off[i] / down[i] * z[i]
            for i in range(n - 1, joint, -1):
                z[i - 1] -= off[i - 1] / up[i] * z[i]
            z[joint] /= misfit[joint] or EPS * largest
            for i in range(joint - 1, -1, -1):
                z[i] = (z[i] - off[i] * z[i + 1]) / down[i]
            for i in range(joint + 1, n):
                z[i] = (z[i] - off[i - 1] * z[i - 1]) / up[i]
            return z / np.linalg.norm(z)

        def apart(z: np.ndarray) -> np.ndarray:
            for _ in range(2):
                z = z - out[:, :j] @ (out[:, :j].T @ z)
            return z

        z = apart(solve(np.eye(n)[joint]))
        if np.linalg.norm(z) < 0.9:
            z = start.normal(size=n)
            for _ in range(4):
                z = apart(solve(apart(z)))
        out[:, j] = z / np.linalg.norm(z)
    return out


def principal_directions(r: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of ``r`` and their right singular vectors, as columns.

    Values that are zero but for rounding are left out.
    """
    diagonal, above, v = bidiagonal(r)
    values = squared_singular_values(diagonal, above)[:components]
    values = values[values > EPS * len(r) * values.max(initial=0)]
    return values, v @ twisted_vectors(diagonal, above, values)
