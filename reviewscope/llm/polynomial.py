"""Eigenvalues and eigenvectors of an integer covariance matrix, from its exact characteristic polynomial.

The polynomial is found modulo many primes (Hessenberg form) and put together by the Chinese
remainder theorem. Its roots are all real, so counting sign changes tells exactly how many lie
above a number; that isolates the largest ones to any precision. Each eigenvector then spans the
null space of the matrix less its root, reached by inverse iteration in long fixed-point numbers.
"""

from __future__ import annotations

import math

import numpy as np

# Roots and vectors carry so many bits below the largest root.
PRECISION = 192


def _is_prime(n: int) -> bool:
    """Miller-Rabin; these bases decide every number below 3,215,031,751."""
    twos = (n - 1 & 1 - n).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, n - 1 >> twos, n)
        if x != 1 and all(pow(x, 1 << i, n) != n - 1 for i in range(twos)):
            return False
    return True


def primes_for(matrix: list[list[int]]) -> list[int]:
    """Primes below 2**31 whose product exceeds twice every coefficient of the polynomial.

    With no negative eigenvalue, no coefficient exceeds (1 + mean eigenvalue) ** size.
    """
    size = len(matrix)
    bound, product, found, n = 2 * (2 + sum(matrix[i][i] for i in range(size)) // size) ** size, 1, [], 2**31 - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: list[list[int]], p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo ``p``, constant term first."""
    a = np.array([[x % p for x in row] for row in matrix], dtype=np.int64)
    size = len(a)
    for k in range(1, size - 1):
        pivots = np.flatnonzero(a[k:, k - 1])
        if not len(pivots):
            continue
        i = k + pivots[0]
        a[[k, i]] = a[[i, k]]
        a[:, [k, i]] = a[:, [i, k]]
        factor = a[k + 1:, k - 1] * pow(int(a[k, k - 1]), -1, p) % p
        a[k + 1:] = (a[k + 1:] - factor[:, None] * a[k] % p) % p
        a[:, k] = (a[:, k] + (a[:, k + 1:] * factor % p).sum(axis=1)) % p
    # Row k is the polynomial of the leading k x k block.
    poly = np.zeros((size + 1, size + 1), dtype=np.int64)
    poly[0, 0] = 1
    for k in range(1, size + 1):
        weights, below = np.zeros(k, dtype=np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = int(a[i, k - 1]) * below % p
            below = below * int(a[i, i - 1]) % p if i else below
        poly[k, 1:] = poly[k - 1, :-1]
        poly[k] = (poly[k] - (weights[:, None] * poly[:k] % p).sum(axis=0)) % p
    return poly[size].tolist()


def combine(residues: dict[int, list[int]]) -> list[int]:
    """The integer coefficients that have these residues (prime -> coefficients), of least size."""
    product = math.prod(residues)
    parts = {p: product // p * pow(product // p, -1, p) for p in residues}
    sums = [sum(parts[p] * r[i] for p, r in residues.items()) % product for i in range(len(next(iter(residues.values()))))]
    return [c - product if 2 * c > product else c for c in sums]


def _roots_above(poly: list[int], at: int) -> int:
    """How many roots of a polynomial with only real roots exceed ``at``: the sign changes of poly(x + at)."""
    c = poly.copy()
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += at * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(poly: list[int], count: int) -> tuple[list[int], int]:
    """The ``count`` largest positive roots, falling, as multiples of 2**-shift; and ``shift``.

    Equal roots are listed as often as they occur. Zero roots are left out, so there may be fewer.
    """
    poly = poly[next(i for i, c in enumerate(poly) if c):]  # every zero root is a factor x
    degree = len(poly) - 1
    if not degree:
        return [], 0
    total = -poly[-2]  # the sum of all roots
    shift = max(PRECISION - total.bit_length(), 0)
    poly = [c << shift * (degree - k) for k, c in enumerate(poly)]
    found, spans = [], [(0, (total << shift) + 1, degree, 0)]
    while spans:
        low, high, above_low, above_high = spans.pop()  # the highest span comes last
        if above_low == above_high or len(found) >= count:
            continue
        if high - low == 1:
            found += [high] * (above_low - above_high)
            continue
        middle = (low + high) // 2
        if above_low - above_high > 1:
            above = _roots_above(poly, middle)
        else:
            value = 0
            for c in reversed(poly):
                value = value * middle + c
            above = above_high if value == 0 or (value > 0) == (above_high % 2 == 0) else above_low
        spans += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:count], shift


def _factorised(a: np.ndarray, bits: int) -> tuple[np.ndarray, list[int]]:
    """Triangular factors of a matrix of fixed-point numbers, rows swapped for the largest pivot."""
    a, order = a.copy(), list(range(len(a)))
    for k in range(len(a)):
        i = max(range(k, len(a)), key=lambda r: abs(a[r, k]))
        a[[k, i]] = a[[i, k]]
        order[k], order[i] = order[i], order[k]
        a[k, k] = a[k, k] or 1  # a root that is exact leaves no pivot; the smallest number stands in
        if k + 1 < len(a):
            a[k + 1:, k] = (a[k + 1:, k] << bits) // a[k, k]
            a[k + 1:, k + 1:] -= a[k + 1:, k, None] * a[k, k + 1:] >> bits
    return a, order


def _unit(v: np.ndarray, bits: int) -> np.ndarray:
    return (v << bits) // max(math.isqrt(int((v * v).sum())), 1)


def eigenvectors(matrix: list[list[int]], roots: list[int], shift: int) -> np.ndarray:
    """One unit vector per root, as rows; those of equal roots are orthogonal to each other."""
    size, bits = len(matrix), PRECISION
    scaled = np.array(matrix, dtype=object).reshape(size, size) << shift
    found: list[np.ndarray] = []
    for k, root in enumerate(roots):
        if not k or root != roots[k - 1]:
            factors, order = _factorised(scaled - np.diag([root] * size), bits)
            same = []
        # Any start will do that is not orthogonal to the vector sought; this one is irregular.
        v = _unit(np.array([(-1) ** (i * k) * math.isqrt((i * i + i + 41 + k) << 40) for i in range(size)], dtype=object), bits)
        for _ in range(3):
            v = v[order]
            for i in range(1, size):
                v[i] -= int((factors[i, :i] * v[:i]).sum()) >> bits
            for i in range(size - 1, -1, -1):
                rest = int((factors[i, i + 1:] * v[i + 1:]).sum()) >> bits if i + 1 < size else 0
                v[i] = ((v[i] - rest) << bits) // factors[i, i]
            v = _unit(v, bits)
            for other in same:
                v = v - (other * (int((v * other).sum()) >> bits) >> bits)
            v = _unit(v, bits)
        same.append(v)
        found.append(v)
    return np.array([[x / (1 << bits) for x in v] for v in found], dtype=float).reshape(len(found), size)
