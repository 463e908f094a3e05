"""Exact spectra of symmetric integer matrices without negative eigenvalues.

The characteristic polynomial is computed without rounding. Each of many prime
numbers is a row: tasks reduce the matrix to Hessenberg form modulo their primes
and return the polynomial's remainders, which the Chinese remainder theorem
joins. All its roots are real, so the roots above any number can be counted by
the sign changes of the shifted polynomial. Counting isolates the largest roots,
and bisection gives them with over 90 correct bits. A null vector of the matrix
less a root is then that root's eigenvector.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

PRIMES_BELOW = 1 << 31
PRIMES_A_TASK = 16
PRECISION = 96
VECTOR_BITS = 320


def large_primes(product: int) -> list[int]:
    """The largest primes below 2**31, as many as their product needs to pass ``product``."""
    small = np.ones(isqrt(PRIMES_BELOW) + 1, bool)
    small[:2] = False
    for n in range(2, isqrt(len(small)) + 1):
        if small[n]:
            small[n * n::n] = False
    factors, found, reached, top = np.flatnonzero(small), [], 1, PRIMES_BELOW
    while True:
        low = top - (1 << 16)
        fits = np.ones(top - low, bool)
        for f in factors:
            fits[-low % f::f] = False
        for prime in (np.flatnonzero(fits)[::-1] + low).tolist():
            found.append(prime)
            reached *= prime
            if reached > product:
                return found
        top = low


def _inverses(values: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Inverses modulo primes below 2**31; that of 0 is 0."""
    out, power, exponent = np.ones_like(values), values % p, p - 2
    while exponent.any():
        out = np.where(exponent & 1, out * power % p, out)
        power, exponent = power * power % p, exponent >> 1
    return out


def _hessenberg(h: np.ndarray, p: np.ndarray) -> None:
    """Reduce each matrix ``h[i]`` to zeros below its first subdiagonal, in place and modulo ``p[i]``."""
    each, p2, p3 = np.arange(len(h)), p[:, None], p[:, None, None]
    for k in range(h.shape[1] - 2):
        pivot = k + 1 + np.argmax(h[:, k + 1:, k] != 0, axis=1)
        rows = h[each, pivot].copy()
        h[each, pivot], h[:, k + 1] = h[:, k + 1].copy(), rows
        columns = h[each, :, pivot].copy()
        h[each, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), columns
        factors = h[:, k + 2:, k] * _inverses(h[:, k + 1, k], p)[:, None] % p2
        h[:, k + 2:] = (h[:, k + 2:] - factors[:, :, None] * h[:, None, k + 1]) % p3
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factors[:, None] % p3).sum(axis=2)) % p2


def polynomial_remainders(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """For each prime, the characteristic polynomial's coefficients modulo it, from the constant to the leading one."""
    d, p2 = len(matrix), primes[:, None]
    h = np.stack([(matrix % int(p)).astype(np.int64) for p in primes])
    _hessenberg(h, primes)
    leading = np.zeros((d + 1, len(primes), d + 1), np.int64)
    leading[0, :, 0] = 1
    for k in range(1, d + 1):
        now = np.roll(leading[k - 1], 1, axis=1)
        now = (now - h[:, k - 1, k - 1, None] * leading[k - 1]) % p2
        below = np.ones(len(primes), np.int64)
        for i in range(k - 2, -1, -1):
            below = below * h[:, i + 1, i] % primes
            now = (now - (h[:, i, k - 1] * below % primes)[:, None] * leading[i]) % p2
        leading[k] = now
    return leading[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients, from the constant to the leading one.

    ``matrix`` is symmetric, holds Python integers and has no negative eigenvalue.
    Its size bounds what passes through the driver.
    """
    d, trace = len(matrix), int(np.trace(matrix))
    primes = large_primes(2 * (2 + trace // d) ** d)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine = batch.column("prime").to_numpy()
            step = max(1, (1 << 20) // d ** 2)
            for at in range(0, len(mine), step):
                part = mine[at:at + step]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array(list(polynomial_remainders(matrix, part)))], ["prime", "remainders"])

    rows = (spark.createDataFrame([(p,) for p in primes], "prime bigint").repartition(-(-len(primes) // PRIMES_A_TASK))
            .mapInArrow(reduce, "prime bigint, remainders array<bigint>").collect())
    whole = 1
    for row in rows:
        whole *= row.prime
    shares = [whole // r.prime * pow(whole // r.prime, -1, r.prime) for r in rows]
    sums = [sum(s * r.remainders[k] for s, r in zip(shares, rows, strict=True)) % whole for k in range(d + 1)]
    return [c - whole if 2 * c > whole else c for c in sums]


def _roots_above(polynomial: list[int], x: int) -> int:
    """How many roots are greater than ``x``, each as often as it occurs, if all roots are real."""
    rest, signs = polynomial[::-1], []
    while rest:
        rest = list(accumulate(rest, lambda above, c: above * x + c))
        value = rest.pop()
        if value:
            signs.append(value > 0)
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _root(polynomial: list[int], rank: int, high: int) -> int:
    """The ``rank``-th largest root, which is positive and at most ``high``, rounded up to an integer."""
    low, above_low, above_high = 0, len(polynomial), 0
    while high - low > 1 and (above_low != rank or above_high != rank - 1):
        middle = (low + high) // 2
        above = _roots_above(polynomial, middle)
        if above >= rank:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    while high - low > 1:
        middle, value = (low + high) // 2, 0
        for c in reversed(polynomial):
            value = value * middle + c
        if value == 0 or (value > 0) == (rank % 2 == 1):
            high = middle
        else:
            low = middle
    return high


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The largest positive roots in falling order, at most ``count``; each is ``(z, s)`` for z / 2**s.

    All roots are real and none is negative. Repeated roots are listed as often as they occur.
    """
    d = len(polynomial) - 1
    positive = d - next(k for k, c in enumerate(polynomial) if c)
    found = []
    for rank in range(1, min(count, positive) + 1):
        shift, z = 0, 0
        while z.bit_length() <= PRECISION:
            shift = 2 * shift + PRECISION
            scaled = [c << shift * (d - k) for k, c in enumerate(polynomial)]
            z = _root(scaled, rank, -scaled[d - 1])
        found.append((z, shift))
    return found


def eigenvectors(matrix: np.ndarray, roots: list[tuple[int, int]]) -> np.ndarray:
    """One unit vector for each root, in rows; they are orthogonal also where roots are equal.

    Elimination and inverse iteration run in integers with over 300 bits, so the
    vectors are right to double precision even where roots lie close together.
    """
    d, one = len(matrix), 1 << VECTOR_BITS
    draws = np.random.default_rng(11)
    vectors: list[np.ndarray] = []
    for z, shift in roots:
        m = matrix * (1 << shift) - np.diag(np.full(d, z, object))
        for k in range(d):
            pivot = k + int(np.argmax(np.abs(m[k:, k])))
            m[[k, pivot]] = m[[pivot, k]]
            m[k, k] = m[k, k] or 1
            factors = m[k + 1:, k] * one // m[k, k]
            m[k + 1:, k:] -= factors[:, None] * m[k, k:] // one
        start = draws.integers(1, 1 << 20, d).astype(object) * one ** 2
        v = np.zeros(d, object)
        for k in range(d - 1, -1, -1):
            v[k] = (start[k] - (m[k, k + 1:] * v[k + 1:]).sum()) // m[k, k]
        for _ in range(2):
            for other in vectors:
                v = v - (v * other).sum() * other // one ** 2
            v = v * one // isqrt(int((v * v).sum()))
        vectors.append(v if v[np.argmax(np.abs(v))] > 0 else -v)
    return np.array([[float(x / one) if x else 0.0 for x in v] for v in vectors]).reshape(len(vectors), d)
