"""Exact products of integer matrices by Strassen's recursion."""

from __future__ import annotations

import numpy as np

#: Below this many rows, columns or components a product is taken directly.
LEAF = 32


def _largest(x: np.ndarray) -> int:
    return max(abs(int(x.max())), abs(int(x.min()))) if x.size else 0


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sums below 2**53 are exact in double precision, which is multiplied far faster."""
    if _largest(a) * _largest(b) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _even(x: np.ndarray) -> np.ndarray:
    """Pad with a row and a column of zeros where their number is odd."""
    return np.pad(x, [(0, n % 2) for n in x.shape]) if any(n % 2 for n in x.shape) else x


def strassen_product(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """`a` @ `b` for int64 matrices of any shape, from seven half-sized products at each level.

    Exact wherever the result itself fits into 64 bits, as steps between may wrap around.
    """
    rows, columns = a.shape[0], b.shape[1]
    if min(rows, columns, a.shape[1]) <= leaf:
        return _direct(a, b)
    a, b = _even(a), _even(b)
    m, d, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :d], a[:m, d:], a[m:, :d], a[m:, d:]
    b11, b12, b21, b22 = b[:d, :n], b[:d, n:], b[d:, :n], b[d:, n:]
    result = np.zeros((2 * m, 2 * n), np.int64)
    c11, c12, c21, c22 = result[:m, :n], result[:m, n:], result[m:, :n], result[m:, n:]
    # Each product is added to its quarters at once, so that only one is held at a time.
    part = strassen_product(a11 + a22, b11 + b22, leaf)
    c11 += part
    c22 += part
    part = strassen_product(a21 + a22, b11, leaf)
    c21 += part
    c22 -= part
    part = strassen_product(a11, b12 - b22, leaf)
    c12 += part
    c22 += part
    part = strassen_product(a22, b21 - b11, leaf)
    c11 += part
    c21 += part
    part = strassen_product(a11 + a12, b22, leaf)
    c11 -= part
    c12 += part
    c22 += strassen_product(a21 - a11, b11 + b12, leaf)
    c11 += strassen_product(a12 - a22, b21 + b22, leaf)
    return result[:rows, :columns]
