"""Largest eigenvalues and eigenvectors of a positive semidefinite integer matrix.

The characteristic polynomial is found exactly: modulo many primes by reduction
to Hessenberg form, then joined by Chinese remaindering. All its roots are real,
so the sign changes of the polynomial shifted by ``a`` count the roots above
``a`` exactly, repeated ones included, and halving an interval closes in on each
root to any precision. Inverse iteration in long decimals then finds the null
space of the matrix less its eigenvalue.
"""

from __future__ import annotations

import decimal
import math
import random
from collections.abc import Iterable, Iterator
from decimal import Decimal
from itertools import accumulate, pairwise

import numpy as np

ROOT_BITS = 90
DIGITS = 80
STEPS = 4


def primes() -> Iterator[int]:
    """Primes below 2^31, largest first: products of two residues fit into 64 bits."""
    for n in range((1 << 31) - 1, 2, -2):
        # No composite below 3,215,031,751 passes for all four bases.
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        if all(pow(b, odd, n) == 1 or any(pow(b, odd << r, n) == n - 1 for r in range(twos)) for b in (2, 3, 5, 7)):
            yield n


def enough_primes(matrix: np.ndarray) -> list[int]:
    """Primes whose product exceeds every coefficient of the characteristic polynomial.

    The coefficients are sums of products of eigenvalues, which are largest when
    all eigenvalues equal their mean.
    """
    size = len(matrix)
    mean = int(np.trace(matrix)) // max(size, 1) + 1
    bound, product, found = max(math.comb(size, k) * mean**k for k in range(size + 1)), 1, []
    for p in primes():
        if product > bound:
            return found
        found.append(p)
        product *= p
    raise ValueError("the matrix is too large")


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo ``p``, highest power first; ``matrix`` holds Python integers."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for m in range(1, size - 1):
        rows = np.flatnonzero(h[m:, m - 1])
        if not len(rows):
            continue
        i = m + rows[0]
        h[[i, m]] = h[[m, i]]
        h[:, [i, m]] = h[:, [m, i]]
        u = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - u[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * u % p).sum(axis=1)) % p
    # Row k holds the polynomial of the leading k x k block, lowest power first.
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(1, size + 1):
        found[k, 1:] = found[k - 1, :-1]
        product, weights = 1, np.zeros(k, np.int64)
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        found[k] = (found[k] - (weights[:, None] * found[:k] % p).sum(axis=0)) % p
    return found[size, ::-1].tolist()


def join_remainders(remainders: Iterable[tuple[int, list[int]]]) -> list[int]:
    """The polynomial from its coefficients modulo each prime. Their signs alternate, as no root is negative."""
    remainders = list(remainders)
    product = math.prod(p for p, _ in remainders)
    weights = [product // p * pow(product // p, -1, p) for p, _ in remainders]
    sums = [sum(w * r for w, r in zip(weights, c)) for c in zip(*(c for _, c in remainders))]
    return [(-s % product) * -1 if k % 2 else s % product for k, s in enumerate(sums)]


def roots_above(polynomial: list[int], a: int) -> int:
    """How many roots of a polynomial with only real roots lie above ``a``, repeated ones counted each time."""
    row, shifted = polynomial, []
    while row:
        row = list(accumulate(row, lambda value, c: value * a + c))
        shifted.append(row.pop())
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in pairwise(signs))


def largest_roots(polynomial: list[int], most: int) -> list[tuple[int, int]]:
    """Up to ``most`` positive roots, largest first, each as (m, s): the root lies in (m, m + 1] / 2^s, and m has ``ROOT_BITS`` bits."""
    found = []
    bound = -polynomial[1] if len(polynomial) > 1 else 0  # the sum of all roots
    for k in range(1, min(most, roots_above(polynomial, 0)) + 1):
        scale, low, high, scaled = 0, 0, bound + 1, polynomial
        while True:
            while high - low > 1:
                middle = (low + high) // 2
                if roots_above(scaled, middle) >= k:
                    low = middle
                else:
                    high = middle
            if low.bit_length() >= ROOT_BITS:
                break
            more = max(ROOT_BITS - low.bit_length(), 1)
            scale, low, high = scale + more, low << more, high << more
            scaled = [c << scale * i for i, c in enumerate(polynomial)]
        found.append((low, scale))
    return found


def _solver(matrix: np.ndarray):
    """Elimination with row exchanges; returns a function that solves for one right side."""
    a, size = matrix.copy(), len(matrix)
    steps = []
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]] = a[[pivot, k]]
        factors = a[k + 1 :, k] / a[k, k]
        a[k + 1 :, k:] -= factors[:, None] * a[k, k:]
        steps.append((pivot, factors))

    def solve(right: np.ndarray) -> np.ndarray:
        x = right.copy()
        for k, (pivot, factors) in enumerate(steps):
            x[[k, pivot]] = x[[pivot, k]]
            x[k + 1 :] -= factors * x[k]
        for k in range(size - 1, -1, -1):
            x[k] = (x[k] - (a[k, k + 1 :] * x[k + 1 :]).sum()) / a[k, k]
        return x

    return solve


def eigenvectors(matrix: np.ndarray, roots: list[tuple[int, int]]) -> tuple[np.ndarray, list[Decimal]]:
    """Unit eigenvectors as rows of doubles, and the eigenvalues. Each vector's largest entry is positive.

    Equal eigenvalues get vectors at right angles to each other.
    """
    found, values = [], []
    with decimal.localcontext(decimal.Context(prec=DIGITS, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN)):
        exact = np.array([[Decimal(int(c)) for c in row] for row in matrix], object)
        dice = random.Random(1)
        for m, scale in roots:
            value = (Decimal(m) + Decimal("0.5")) / (1 << scale)
            solve = _solver(exact - np.diag([value] * len(matrix)))
            v = np.array([Decimal(dice.randrange(1, 1000)) for _ in matrix], object)
            for _ in range(STEPS):
                for _, other in found:
                    v = v - (v * other).sum() * other
                v = solve(v)
                v = v / (v * v).sum().sqrt()
            v = v * (1 if max(v, key=abs) > 0 else -1)
            found.append((value, v))
            values.append(value)
    return np.array([v.astype(float) for _, v in found]).reshape(len(found), len(matrix)), values
